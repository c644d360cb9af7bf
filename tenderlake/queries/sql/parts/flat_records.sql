WITH untyped AS (
    SELECT
        record_id, collected_at, (collected_at AT TIME ZONE 'UTC')::DATE AS collection_day,
        numero_controle, orgao_entidade.cnpj AS cnpj_orgao,
        orgao_entidade.razao_social AS razao_social,
        unidade_orgao.municipio_nome AS municipio_nome, unidade_orgao.uf_sigla AS uf,
        data_publicacao, ano_compra, objeto_compra, modalidade_id, modalidade_nome,
        situacao_compra_id AS situacao_id, situacao_compra_nome AS situacao_nome,
        valor_total_estimado AS value_text
    FROM raw_notices
)
$typed
