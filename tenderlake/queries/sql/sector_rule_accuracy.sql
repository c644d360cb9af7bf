WITH labels AS (
    SELECT numero_controle, last(ramo_revisado ORDER BY reviewed_at, review_id) AS ramo_revisado
    FROM sector_reviews
    WHERE ramo_revisado IS NOT NULL
    GROUP BY numero_controle
)
SELECT
    ramo_revisado, ramo_mei, count(*) AS notice_count,
    count(*) / sum(count(*)) OVER (PARTITION BY ramo_revisado) AS share_of_reviewed,
    count(*) / sum(count(*)) OVER (PARTITION BY ramo_mei) AS share_of_predicted
FROM ($notices) JOIN labels USING (numero_controle)
GROUP BY ramo_revisado, ramo_mei
