WITH judged AS (
    SELECT *, coalesce(items IS NOT NULL OR http_status = 204, false) AS has_succeeded
    FROM ($fetches)
),
failures AS (
    SELECT
        *,
        bool_or(has_succeeded) OVER (
            PARTITION BY run_id, pagina ORDER BY fetched_at DESC, fetch_id DESC
        ) AS is_recovered
    FROM judged
    QUALIFY NOT has_succeeded
)
SELECT
    (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_day,
    CASE
        WHEN http_status IS NULL THEN 'timeout'
        WHEN http_status >= 500 THEN 'server_error'
        WHEN http_status >= 400 THEN 'client_error'
        ELSE 'bad_body'
    END AS failure_kind,
    count(*) AS failed_fetches,
    count(*) FILTER (is_recovered) AS recovered_fetches,
    count(DISTINCT run_id) AS runs_affected
FROM failures
GROUP BY ALL
