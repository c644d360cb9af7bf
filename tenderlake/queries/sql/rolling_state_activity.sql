WITH dated AS (SELECT * FROM ($notices) WHERE publication_day IS NOT NULL)
SELECT days.uf, days.publication_day, $totals, count(DISTINCT cnpj_orgao) AS orgaos_distintos
FROM (SELECT DISTINCT uf, publication_day FROM dated) AS days
JOIN dated
    ON dated.uf IS NOT DISTINCT FROM days.uf
    AND days.publication_day - dated.publication_day BETWEEN 0 AND 29
GROUP BY days.uf, days.publication_day
