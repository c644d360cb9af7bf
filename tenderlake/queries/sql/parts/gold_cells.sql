-- The five Gold tables over the notices in `counted`, each of which has a `period`.
SELECT
    target, period AS periodo_inicio, period AS periodo_fim, uf, ramo_mei, faixa_valor,
    situacao_nome, ano, mes, total_contratacoes, valor_total, valor_maximo, orgaos_distintos
FROM (
    SELECT 'gold_area_de_servico' AS target, period, uf, ramo_mei, $totals,
        round(coalesce(max(exact_value), 0), 2)::DOUBLE AS valor_maximo
    FROM counted GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'gold_estado' AS target, period, uf, $totals,
        count(DISTINCT cnpj_orgao) AS orgaos_distintos
    FROM counted GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'gold_faixa_de_valor' AS target, period, uf, faixa_valor, $totals
    FROM counted GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'gold_situacao' AS target, period, uf, situacao_nome, $totals
    FROM counted GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'gold_por_mes' AS target, uf, ano, mes, $totals,
        count(DISTINCT cnpj_orgao) AS orgaos_distintos
    FROM counted GROUP BY ALL
)
