WITH small AS (
    SELECT numero_controle, cnpj_orgao, municipio_nome, ramo_mei, publication_day, exact_value
    FROM ($notices)
    WHERE modalidade_id = 8 AND valor_total_estimado > 0 AND valor_total_estimado <= 17600
)
SELECT
    this.numero_controle, cnpj_orgao, municipio_nome, ramo_mei, this.publication_day,
    count(*) AS window_count, round(sum(other.exact_value), 2)::DOUBLE AS window_total
FROM small AS this JOIN small AS other USING (cnpj_orgao, municipio_nome, ramo_mei)
WHERE this.publication_day - other.publication_day BETWEEN 0 AND 29
GROUP BY ALL
HAVING sum(other.exact_value) > 17600
