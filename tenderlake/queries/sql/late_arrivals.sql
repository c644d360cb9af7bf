WITH seen AS ($sightings),
judged AS (
    SELECT
        notice.publication_day,
        greatest(min(seen.collection_day) - notice.publication_day, 0) AS lag_days,
        notice.situacao_nome IS DISTINCT FROM
            last(seen.situacao_nome ORDER BY seen.collected_at, seen.record_id)
                FILTER (seen.collection_day <= notice.publication_day) AS has_changed
    FROM ($notices) AS notice JOIN seen USING (numero_controle)
    WHERE notice.publication_day IS NOT NULL
    GROUP BY numero_controle, notice.publication_day, notice.situacao_nome
)
SELECT
    publication_day,
    count(*) AS notice_count,
    count(*) FILTER (lag_days > 0) AS late_count,
    max(lag_days)::INT AS max_lag_days,
    count(*) FILTER (lag_days = 0 AND has_changed) AS changed_count,
    late_count + changed_count > 0 AS needs_backfill
FROM judged
GROUP BY publication_day
