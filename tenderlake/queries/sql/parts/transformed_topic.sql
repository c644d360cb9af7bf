WITH payloads AS (SELECT *, msg_value AS payload FROM transformed_messages),
located AS (
    SELECT
        *,
        [
            '/numero_controle', '/cnpj_orgao', '/razao_social', '/municipio_nome', '/uf',
            '/data_publicacao', '/ano_compra', '/objeto_compra', '/modalidade_id',
            '/modalidade_nome', '/situacao_id', '/situacao_nome', '/valor_total_estimado',
            '/ramo_mei', '/data_coleta'
        ] AS paths
    FROM ($objects)
)
SELECT
    * REPLACE (texts[14] AS ramo_mei),
    CASE
        WHEN regexp_full_match(texts[15], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?')
        THEN TRY_CAST(texts[15] AS TIMESTAMP) AT TIME ZONE 'UTC'
    END AS data_coleta
FROM ($fields_at_paths)
