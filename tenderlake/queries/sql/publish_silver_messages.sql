WITH stamped AS (
    SELECT $flat_columns, ramo_mei,
        strftime(collected_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS data_coleta
    FROM ($notices)
)
SELECT
    numero_controle AS msg_key, to_json(stamped)::VARCHAR AS msg_value, 15 AS field_count,
    data_coleta, objeto_compra, ramo_mei, valor_total_estimado
FROM stamped
