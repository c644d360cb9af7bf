WITH stored AS (SELECT $flat_columns, ramo_mei FROM ($notices)),
incoming AS (
    SELECT numero_controle AS new_key, situacao_id AS new_id, situacao_nome AS new_name
    FROM ($valid_messages)
    WHERE json_exists(j, '/situacaoCompraNome')
    QUALIFY $is_last_message
)
SELECT
    stored.* REPLACE (
        coalesce(numero_controle, new_key) AS numero_controle,
        if(new_key IS NULL, situacao_id, new_id) AS situacao_id,
        if(new_key IS NULL, situacao_nome, new_name) AS situacao_nome
    ),
    CASE
        WHEN new_key IS NULL THEN 'kept'
        WHEN stored.numero_controle IS NULL THEN 'inserted'
        WHEN stored.situacao_id IS DISTINCT FROM new_id
            OR stored.situacao_nome IS DISTINCT FROM new_name THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM stored FULL JOIN incoming ON numero_controle = new_key
