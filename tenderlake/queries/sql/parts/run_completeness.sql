WITH pages AS (
    SELECT
        run_id,
        pagina,
        last(len(items) ORDER BY fetched_at, fetch_id) FILTER (items IS NOT NULL) AS records,
        count(*) FILTER (j IS NULL AND http_status IS DISTINCT FROM 204) AS failures
    FROM ($fetches)
    GROUP BY ALL
)
SELECT
    run_id, total_paginas, total_registros,
    count(records) AS pages_received,
    coalesce(sum(records), 0)::BIGINT AS records_received,
    sum(failures)::BIGINT AS failed_fetches,
    count(records) FILTER (pagina BETWEEN 1 AND total_paginas) >= total_paginas
        AND records_received = total_registros AS is_complete
FROM ($announced) JOIN pages USING (run_id)
GROUP BY run_id, total_paginas, total_registros
