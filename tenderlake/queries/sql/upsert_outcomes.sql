WITH compared AS (
    SELECT
        collection_day,
        ($flat_columns) AS content,
        lag(content) OVER (PARTITION BY numero_controle ORDER BY collected_at, record_id) AS previous
    FROM ($sightings)
)
SELECT
    collection_day,
    count(*) FILTER (previous IS NULL) AS inseridos,
    count(previous) FILTER (previous IS DISTINCT FROM content) AS atualizados,
    count(previous) FILTER (previous IS NOT DISTINCT FROM content) AS inalterados,
    (sum(inseridos) OVER (ORDER BY collection_day))::BIGINT AS total_documentos
FROM compared
GROUP BY collection_day
