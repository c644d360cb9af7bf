WITH incoming AS (SELECT $flat_columns FROM ($last_messages)),
stored AS (SELECT $flat_columns FROM ($stored_documents)),
pairs AS (
    SELECT
        numero_controle, to_json(stored) AS old_row, to_json(incoming) AS new_row,
        stored.situacao_nome AS old_situacao, incoming.situacao_nome AS new_situacao,
        stored.valor_total_estimado AS old_valor, incoming.valor_total_estimado AS new_valor
    FROM incoming JOIN stored USING (numero_controle)
)
SELECT
    numero_controle,
    array_to_string(list_sort([
        field FOR field IN json_keys(new_row)
        IF (old_row ->> field) IS DISTINCT FROM (new_row ->> field)
    ]), ',') AS changed_fields,
    old_situacao, new_situacao, old_valor, new_valor
FROM pairs
WHERE changed_fields <> ''
