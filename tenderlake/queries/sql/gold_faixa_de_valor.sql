SELECT '20260510' AS periodo_inicio, '20260510' AS periodo_fim, uf, faixa_valor, $totals
FROM ($notices)
GROUP BY uf, faixa_valor
ORDER BY uf NULLS FIRST, faixa_valor
