WITH seen AS (SELECT * FROM ($sightings) WHERE publication_day IS NOT NULL),
runs AS (
    SELECT *, false AS is_backfill FROM seen WHERE collection_day = publication_day
    UNION ALL
    SELECT *, true FROM seen WHERE publication_day = DATE '2026-05-10'
),
cells AS (
    SELECT is_backfill, strftime(publication_day, '%Y%m%d') AS period, uf, situacao_nome, $totals
    FROM (
        SELECT * FROM runs
        QUALIFY row_number() OVER (
            PARTITION BY is_backfill, numero_controle, publication_day
            ORDER BY collected_at DESC, record_id DESC
        ) = 1
    )
    GROUP BY ALL
)
SELECT
    period AS periodo_inicio, period AS periodo_fim, uf, situacao_nome, total_contratacoes,
    valor_total,
    CASE
        WHEN count(*) OVER (PARTITION BY period, uf, situacao_nome) = 2 THEN 'overwritten'
        WHEN is_backfill THEN 'inserted'
        WHEN period = '20260510' THEN 'stale'
        ELSE 'other_day'
    END AS outcome
FROM cells
QUALIFY row_number() OVER (PARTITION BY period, uf, situacao_nome ORDER BY is_backfill DESC) = 1
