SELECT uf, ano, mes, $totals, count(DISTINCT cnpj_orgao) AS orgaos_distintos
FROM ($last_messages)
GROUP BY uf, ano, mes
