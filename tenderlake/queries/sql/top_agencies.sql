WITH buyers AS (
    SELECT uf, ramo_mei, cnpj_orgao, $totals, sum(exact_value) AS bought
    FROM ($notices)
    WHERE cnpj_orgao IS NOT NULL AND valor_total_estimado > 0
    GROUP BY ALL
)
SELECT
    uf, ramo_mei,
    (row_number() OVER (PARTITION BY uf, ramo_mei ORDER BY valor_total DESC, cnpj_orgao))::INT
        AS market_rank,
    cnpj_orgao, total_contratacoes, valor_total,
    bought / sum(bought) OVER (PARTITION BY uf, ramo_mei) AS market_share
FROM buyers
QUALIFY market_rank <= 10
