WITH keys AS (
    SELECT 'raw_notices' AS layer_name, coalesce(numero_controle, '') AS row_key FROM raw_notices
    UNION ALL SELECT 'bronze_docs', coalesce(numero_controle, '') FROM bronze_docs
    UNION ALL SELECT 'raw_messages', coalesce(msg_key, '') FROM raw_messages
    UNION ALL SELECT 'transformed_messages', coalesce(msg_key, '') FROM transformed_messages
    UNION ALL SELECT 'dead_letters', coalesce(msg_key, '') FROM dead_letters
),
layers AS (
    SELECT unnest(
        ['raw_notices', 'bronze_docs', 'raw_messages', 'transformed_messages', 'dead_letters']
    ) AS layer_name
)
SELECT
    layer_name, count(row_key) AS row_count, count(*) FILTER (row_key = '') AS keyless_rows,
    count(DISTINCT nullif(row_key, '')) AS distinct_keys
FROM layers LEFT JOIN keys USING (layer_name)
GROUP BY layer_name
