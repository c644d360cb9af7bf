SELECT $flat_columns, ramo_mei
FROM ($stored_documents)
WHERE j IS NOT NULL AND numero_controle <> ''
