SELECT uf, ano, mes, $totals, count(DISTINCT cnpj_orgao) AS orgaos_distintos
FROM ($notices)
GROUP BY uf, ano, mes
ORDER BY uf NULLS FIRST, ano NULLS FIRST, mes NULLS FIRST
