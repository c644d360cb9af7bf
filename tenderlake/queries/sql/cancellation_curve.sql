WITH watched AS (
    SELECT
        first(ramo_mei ORDER BY collected_at, record_id) AS sector,
        min(collection_day) FILTER (situacao_nome IN ('Revogada', 'Anulada')) AS cancelled_on,
        coalesce(cancelled_on, (SELECT max(collection_day) FROM ($flat_records)))
            - min(collection_day) AS age
    FROM ($sightings)
    GROUP BY numero_controle
),
steps AS (
    SELECT
        sector,
        step.age,
        count(*) AS at_risk,
        count(cancelled_on) FILTER (watched.age = step.age) AS cancelled
    FROM (SELECT DISTINCT sector, age FROM watched WHERE cancelled_on IS NOT NULL) AS step
    JOIN watched USING (sector)
    WHERE watched.age >= step.age
    GROUP BY ALL
)
SELECT
    sector AS ramo_mei, age::INT AS age_days, at_risk, cancelled,
    product(1 - cancelled / at_risk) OVER (PARTITION BY sector ORDER BY age) AS standing_share
FROM steps
