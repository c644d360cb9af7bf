WITH wanted AS (
    SELECT numero_controle, unnest((SELECT list(DISTINCT rule_set) FROM sector_rules)) AS rule_set
    FROM ($notices)
)
SELECT numero_controle, rule_set, coalesce(rule_label, 'Outros') AS rule_label, rule_id
FROM wanted LEFT JOIN ($rule_matches) USING (numero_controle, rule_set)
