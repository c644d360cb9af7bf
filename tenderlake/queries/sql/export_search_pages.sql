WITH numbered AS (
    SELECT
        numero_controle,
        row_number() OVER (ORDER BY data_publicacao NULLS FIRST, numero_controle) - 1 AS before,
        count(*) OVER () AS total_registros
    FROM ($notices)
    WHERE modalidade_id = 8
)
SELECT
    numero_controle, (before // 50 + 1)::INT AS pagina, (before % 50 + 1)::INT AS item_position,
    ceil(total_registros / 50)::INT AS total_paginas, total_registros
FROM numbered
