SELECT $flat_columns, ramo_mei
FROM ($notices)
WHERE publication_day BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
    AND modalidade_id = 8 AND uf = 'SP'
