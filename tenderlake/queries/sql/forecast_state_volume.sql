WITH counts AS (
    SELECT uf, ramo_mei, publication_day - DATE '2025-10-01' AS t, count(*) AS notices
    FROM ($notices)
    WHERE publication_day BETWEEN DATE '2025-10-01' AND DATE '2026-05-31'
    GROUP BY ALL
),
series AS (
    SELECT uf, ramo_mei, t, sum(notices) AS y
    FROM (
        SELECT * FROM counts
        UNION ALL
        SELECT *, unnest(range(243)), 0 FROM (SELECT DISTINCT uf, ramo_mei FROM counts)
    )
    GROUP BY ALL
),
centred AS (
    SELECT *, avg(y) OVER weekday AS level, avg(t) OVER weekday AS mean_t
    FROM series
    WINDOW weekday AS (PARTITION BY uf, ramo_mei, t % 7)
),
last_four_weeks AS (
    SELECT *, regr_slope(y - level, t - mean_t) OVER (PARTITION BY uf, ramo_mei) AS slope
    FROM centred
    QUALIFY t >= 243 - 28
)
SELECT
    uf, ramo_mei, DATE '2025-10-01' + (t + 28)::INT AS forecast_day,
    round(greatest(level + slope * (t + 28 - mean_t), 0), 6) AS expected_notices
FROM last_four_weeks
