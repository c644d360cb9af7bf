SELECT
    numero_controle,
    count(*) AS row_count,
    count(DISTINCT record_id) AS record_count,
    count(DISTINCT (
        orgao_entidade, unidade_orgao, data_publicacao, ano_compra, objeto_compra, modalidade_id,
        modalidade_nome, situacao_compra_id, situacao_compra_nome, valor_total_estimado
    )) AS version_count,
    min(collected_at) AS first_collected,
    max(collected_at) AS last_collected
FROM raw_notices
GROUP BY numero_controle
HAVING count(*) > 1
