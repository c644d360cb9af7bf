WITH priced AS (SELECT * FROM ($notices) WHERE valor_total_estimado > 0),
peers AS (
    SELECT
        ramo_mei AS sector, modalidade_id AS procedure_id, count(*) AS peer_count,
        list_sort(list(valor_total_estimado))[(count(*) + 1) // 2] AS peer_median
    FROM priced
    GROUP BY ramo_mei, modalidade_id
)
SELECT
    numero_controle, ramo_mei, modalidade_id, valor_total_estimado, peer_count, peer_median,
    valor_total_estimado / peer_median AS times_median
FROM priced JOIN peers ON ramo_mei = sector AND modalidade_id IS NOT DISTINCT FROM procedure_id
WHERE exact_value > 100 * peer_median::VARCHAR::DECIMAL(30, 10)
