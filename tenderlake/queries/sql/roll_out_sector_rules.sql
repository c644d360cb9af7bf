WITH relabelled AS (
    SELECT
        strftime(publication_day, '%Y%m%d') AS period, uf, exact_value,
        ramo_mei AS old_sector, coalesce(rule_label, 'Outros') AS new_sector
    FROM ($notices)
    LEFT JOIN (SELECT * FROM ($rule_matches) WHERE rule_set = 'estrito') USING (numero_controle)
),
both_cells AS (
    SELECT *, ramo_mei = new_sector AS is_now
    FROM (SELECT *, unnest(list_distinct([old_sector, new_sector])) AS ramo_mei FROM relabelled)
)
SELECT
    period AS periodo_inicio, period AS periodo_fim, uf, ramo_mei,
    count(*) FILTER (is_now) AS total_contratacoes,
    round(coalesce(sum(exact_value) FILTER (is_now), 0), 2)::DOUBLE AS valor_total,
    round(coalesce(max(exact_value) FILTER (is_now), 0), 2)::DOUBLE AS valor_maximo,
    count(*) FILTER (is_now AND old_sector <> new_sector) AS moved_in,
    count(*) FILTER (NOT is_now) AS moved_out
FROM both_cells
GROUP BY ALL
