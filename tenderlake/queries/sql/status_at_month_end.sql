WITH months AS (
    SELECT DISTINCT date_trunc('month', collection_day)::DATE AS month_start FROM ($flat_records)
),
known AS (
    SELECT *
    FROM months JOIN ($sightings) ON collection_day < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY month_start, numero_controle ORDER BY collected_at DESC, record_id DESC
    ) = 1
)
SELECT month_start, uf, situacao_nome, $totals FROM known GROUP BY ALL
