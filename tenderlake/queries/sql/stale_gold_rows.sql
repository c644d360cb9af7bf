WITH stored AS (
    WITH counted AS (
        SELECT *, strftime(publication_day, '%Y%m%d') AS period
        FROM ($sightings)
        QUALIFY row_number() OVER (PARTITION BY numero_controle ORDER BY collected_at, record_id) = 1
    )
    $gold_cells
)
SELECT * EXCLUDE (valor_maximo, orgaos_distintos, is_stored)
FROM (SELECT *, true AS is_stored FROM stored UNION ALL SELECT *, false FROM ($daily_cells))
QUALIFY bool_and(is_stored) OVER (
    PARTITION BY target, periodo_inicio, uf, ramo_mei, faixa_valor, situacao_nome, ano, mes
)
