SELECT
    '20260510' AS periodo_inicio, '20260510' AS periodo_fim, uf, $totals,
    count(DISTINCT cnpj_orgao) AS orgaos_distintos
FROM ($notices)
GROUP BY uf
ORDER BY total_contratacoes DESC, uf NULLS FIRST
