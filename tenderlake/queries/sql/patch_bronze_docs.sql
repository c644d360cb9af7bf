WITH versions AS (
    SELECT numero_controle, j, msg_time, msg_partition, msg_offset FROM ($valid_messages)
    UNION ALL BY NAME
    SELECT numero_controle, j FROM ($stored_documents)
),
fields AS (
    SELECT *, json_extract(j, '/' || field_name) AS field_value
    FROM (SELECT *, unnest(json_keys(j)) AS field_name FROM versions)
    QUALIFY row_number() OVER (
        PARTITION BY numero_controle, field_name
        ORDER BY msg_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC
    ) = 1
)
SELECT
    numero_controle,
    field_name,
    $json_type AS json_type,
    field_value::VARCHAR AS field_json,
    CASE WHEN json_type = 'string' THEN field_value ->> '$' END AS string_value,
    CASE WHEN json_type = 'number' THEN field_value::DOUBLE END AS number_value,
    msg_time AS set_at
FROM fields
