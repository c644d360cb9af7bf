SELECT
    run_id,
    CASE
        WHEN json_type(first_page, '/totalPaginas') IN ('BIGINT', 'UBIGINT')
        THEN (first_page ->> 'totalPaginas')::INT
        WHEN was_empty THEN 0
        ELSE 1
    END AS total_paginas,
    CASE
        WHEN json_type(first_page, '/totalRegistros') IN ('BIGINT', 'UBIGINT')
        THEN (first_page ->> 'totalRegistros')::BIGINT
        ELSE 0
    END AS total_registros
FROM (
    SELECT
        run_id,
        last(j ORDER BY fetched_at, fetch_id) FILTER (pagina = 1 AND j IS NOT NULL) AS first_page,
        bool_or(http_status = 204) AS was_empty
    FROM ($fetches)
    GROUP BY run_id
)
