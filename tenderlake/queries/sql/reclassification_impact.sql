SELECT uf, ramo_mei AS old_sector, coalesce(rule_label, 'Outros') AS new_sector, $totals
FROM ($notices)
LEFT JOIN (SELECT * FROM ($rule_matches) WHERE rule_set = 'estrito') USING (numero_controle)
GROUP BY ALL
