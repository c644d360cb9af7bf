SELECT
    concat_ws(
        ',',
        if(grouping(uf) = 0, 'uf', NULL),
        if(grouping(ramo_mei) = 0, 'ramo_mei', NULL),
        if(grouping(faixa_valor) = 0, 'faixa_valor', NULL),
        if(grouping(situacao_nome) = 0, 'situacao_nome', NULL)
    ) AS grouped_by,
    uf, ramo_mei, faixa_valor, situacao_nome, $totals,
    count(DISTINCT cnpj_orgao) AS orgaos_distintos
FROM ($notices)
GROUP BY CUBE (uf, ramo_mei, faixa_valor, situacao_nome)
HAVING count(*) > 0
