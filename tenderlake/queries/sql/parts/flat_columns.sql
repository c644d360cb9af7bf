numero_controle, cnpj_orgao, razao_social, municipio_nome, uf, data_publicacao, ano_compra,
objeto_compra, modalidade_id, modalidade_nome, situacao_id, situacao_nome, valor_total_estimado
