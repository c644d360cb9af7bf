WITH versions AS (
    SELECT numero_controle, j, fetched_at, fetch_id, item_position FROM ($page_records) WHERE is_valid
    UNION ALL BY NAME
    SELECT numero_controle, j FROM ($stored_documents)
),
fields AS (
    SELECT *
    FROM (SELECT *, unnest(json_keys(j)) AS field_name FROM versions)
    QUALIFY row_number() OVER (
        PARTITION BY numero_controle, field_name
        ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC, item_position DESC
    ) = 1
),
documents AS (
    WITH payloads AS (
        SELECT
            numero_controle AS stored_key,
            string_agg(field_name, ',' ORDER BY field_name) AS field_names,
            json_group_object(field_name, json_extract(j, '/' || field_name))::VARCHAR AS payload
        FROM fields
        GROUP BY numero_controle
    )
    SELECT * FROM ($decoded)
),
published AS (
    SELECT numero_controle AS stored_key, count(fetch_id) AS messages_published
    FROM versions
    GROUP BY ALL
)
SELECT
    stored_key AS numero_controle, coalesce(field_names, '') AS field_names, uf, municipio_nome,
    situacao_nome, valor_total_estimado, messages_published
FROM published LEFT JOIN documents USING (stored_key)
