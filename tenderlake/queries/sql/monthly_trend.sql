WITH months AS (
    SELECT uf, ramo_mei, date_trunc('month', publication_day)::DATE AS month_start, $totals
    FROM ($notices)
    WHERE publication_day IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    coalesce(
        max(other.total_contratacoes) FILTER (other.month_start = this.month_start - INTERVAL 1 MONTH),
        0
    ) AS previous_total,
    this.total_contratacoes / nullif(previous_total, 0) AS growth_ratio,
    (sum(other.valor_total::DECIMAL(18, 2)) FILTER (
        other.month_start BETWEEN date_trunc('year', this.month_start) AND this.month_start
    ))::DOUBLE AS valor_year_to_date
FROM months AS this
JOIN months AS other ON this.uf IS NOT DISTINCT FROM other.uf AND this.ramo_mei = other.ramo_mei
GROUP BY this.uf, this.ramo_mei, this.month_start, this.total_contratacoes, this.valor_total
