SELECT
    run_id, periodo_inicio, uf_filter, count(numero_controle) AS total_registros,
    ceil(count(numero_controle) / 50)::INT AS total_paginas
FROM ($request_windows)
LEFT JOIN ($notices)
    ON strftime(publication_day, '%Y%m%d') = periodo_inicio AND modalidade_id = 8
    AND (uf_filter IS NULL OR uf = uf_filter)
WHERE periodo_inicio IS NOT NULL
GROUP BY ALL
