WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY cnpj_orgao, ramo_mei) AS in_sector
    FROM ($notices)
    WHERE cnpj_orgao IS NOT NULL
)
SELECT
    cnpj_orgao,
    last(razao_social ORDER BY collected_at, record_id) FILTER (razao_social <> '') AS razao_social,
    count(*) AS total_contratacoes,
    count(*) FILTER (situacao_nome IN ('Revogada', 'Anulada')) AS cancelled,
    count(DISTINCT uf) AS state_count,
    round(coalesce(sum(exact_value), 0), 2)::DOUBLE AS valor_total,
    median(valor_total_estimado) AS valor_mediano,
    first(ramo_mei ORDER BY in_sector DESC, ramo_mei) AS main_sector
FROM counted
GROUP BY cnpj_orgao
