SELECT DISTINCT
    record_id,
    coalesce(numero_controle, '') AS msg_key,
    to_json({
        numeroControle: numero_controle,
        orgaoEntidade: CASE WHEN orgao_entidade IS NOT NULL THEN
            {cnpj: orgao_entidade.cnpj, razaoSocial: orgao_entidade.razao_social} END,
        unidadeOrgao: CASE WHEN unidade_orgao IS NOT NULL THEN
            {municipioNome: unidade_orgao.municipio_nome, ufSigla: unidade_orgao.uf_sigla} END,
        dataPublicacao: data_publicacao,
        anoCompra: ano_compra,
        objetoCompra: objeto_compra,
        modalidadeId: modalidade_id,
        modalidadeNome: modalidade_nome,
        situacaoCompraId: situacao_compra_id,
        situacaoCompraNome: situacao_compra_nome,
        valorTotalEstimado: valor_total_estimado
    })::VARCHAR AS msg_value,
    11 AS field_count,
    unidade_orgao.uf_sigla AS uf,
    objeto_compra,
    valor_total_estimado AS valor_text
FROM raw_notices
