SELECT '20260510' AS periodo_inicio, '20260510' AS periodo_fim, uf, situacao_nome, $totals
FROM ($notices)
GROUP BY uf, situacao_nome
ORDER BY uf NULLS FIRST, total_contratacoes DESC, situacao_nome NULLS FIRST
