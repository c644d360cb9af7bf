WITH runs AS (
    SELECT *, strptime(periodo_inicio, '%Y%m%d')::DATE AS collection_day
    FROM ($request_windows) LEFT JOIN ($run_completeness) USING (run_id)
),
calendar AS (
    SELECT
        unnest(generate_series(min(collection_day), max(collection_day), INTERVAL 1 DAY))::DATE
            AS collection_day
    FROM runs
)
SELECT
    collection_day,
    count(run_id) AS run_count,
    count(*) FILTER (is_complete AND uf_filter IS NULL) AS covering_runs,
    covering_runs = 0 AS needs_run
FROM calendar LEFT JOIN runs USING (collection_day)
GROUP BY collection_day
