SELECT
    run_id, pagina, count(fetch_id) AS attempts,
    last(http_status ORDER BY fetched_at, fetch_id) AS last_status
FROM (SELECT run_id, unnest(generate_series(1, total_paginas))::INT AS pagina FROM ($announced))
LEFT JOIN ($fetches) USING (run_id, pagina)
GROUP BY run_id, pagina
HAVING count(items) = 0
