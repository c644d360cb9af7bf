-- The rows of `located` with the flat fields of `j`, which stand at the list of `paths`.
WITH extracted AS (
    SELECT
        * EXCLUDE (paths),
        [json_extract(j, path) FOR path IN paths] AS found,
        [
            CASE WHEN json_type(v) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN v ->> '$' END
            FOR v IN found
        ] AS texts,
        [
            CASE
                WHEN json_type(v) = 'VARCHAR' AND NOT regexp_full_match(v ->> '$', '[0-9]+') THEN NULL
                WHEN TRY_CAST(v ->> '$' AS DOUBLE) % 1 = 0 THEN TRY_CAST(v ->> '$' AS INT)
            END
            FOR v IN found
        ] AS integers
    FROM located
),
untyped AS (
    SELECT
        * EXCLUDE (found, integers),
        coalesce(json_type(found[1]) = 'VARCHAR' AND texts[1] <> '', false) AS is_valid,
        texts[1] AS numero_controle, texts[2] AS cnpj_orgao, texts[3] AS razao_social,
        texts[4] AS municipio_nome, texts[5] AS uf, texts[6] AS data_publicacao,
        integers[7] AS ano_compra, texts[8] AS objeto_compra, integers[9] AS modalidade_id,
        texts[10] AS modalidade_nome, texts[11] AS situacao_id, texts[12] AS situacao_nome,
        found[13] ->> '$' AS value_text
    FROM extracted
)
$typed
