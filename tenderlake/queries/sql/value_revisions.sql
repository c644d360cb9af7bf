SELECT
    numero_controle,
    first(valor_total_estimado ORDER BY collected_at, record_id) AS first_valor,
    last(valor_total_estimado ORDER BY collected_at, record_id) AS last_valor,
    first(faixa_valor ORDER BY collected_at, record_id) AS first_faixa,
    last(faixa_valor ORDER BY collected_at, record_id) AS last_faixa
FROM ($sightings)
WHERE valor_total_estimado IS NOT NULL
GROUP BY numero_controle
HAVING first_valor <> last_valor
