WITH sides AS (
    SELECT $flat_columns, ramo_mei, collection_day >= DATE '2026-05-01' AS is_incoming
    FROM ($sightings)
    QUALIFY row_number() OVER (
        PARTITION BY numero_controle, is_incoming ORDER BY collected_at DESC, record_id DESC
    ) = 1
),
stored AS (SELECT * EXCLUDE (is_incoming) FROM sides WHERE NOT is_incoming),
incoming AS (SELECT * EXCLUDE (is_incoming) FROM sides WHERE is_incoming),
same AS (SELECT * FROM stored INTERSECT SELECT * FROM incoming)
SELECT
    *,
    CASE
        WHEN numero_controle IN (SELECT numero_controle FROM same) THEN 'unchanged'
        WHEN numero_controle IN (SELECT numero_controle FROM stored) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM incoming
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN incoming USING (numero_controle)
