SELECT
    '20260510' AS periodo_inicio, '20260510' AS periodo_fim, uf, ramo_mei, $totals,
    round(coalesce(max(exact_value), 0), 2)::DOUBLE AS valor_maximo
FROM ($notices)
GROUP BY uf, ramo_mei
ORDER BY uf NULLS FIRST, total_contratacoes DESC, ramo_mei
