WITH seen AS ($sightings),
batch AS (SELECT numero_controle FROM seen WHERE collection_day >= DATE '2026-05-01'),
both_times AS (
    SELECT *, false AS is_now FROM seen WHERE collection_day < DATE '2026-05-01'
    QUALIFY $is_last_record
    UNION ALL
    SELECT *, true FROM seen QUALIFY $is_last_record
)
SELECT
    uf, ano, mes,
    count(*) FILTER (is_now) AS total_contratacoes,
    round(coalesce(sum(exact_value) FILTER (is_now), 0), 2)::DOUBLE AS valor_total,
    count(DISTINCT cnpj_orgao) FILTER (is_now) AS orgaos_distintos,
    bool_or(numero_controle IN (SELECT numero_controle FROM batch)) AS refreshed
FROM both_times
GROUP BY uf, ano, mes
