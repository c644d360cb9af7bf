WITH marked AS (
    SELECT
        *,
        collected_at < TIMESTAMPTZ '2026-05-11 00:00:00+00' AS is_history,
        collected_at < TIMESTAMPTZ '2026-05-18 00:00:00+00'
            AND publication_day IS NOT DISTINCT FROM DATE '2026-05-10' AS is_backfill
    FROM ($sightings)
),
given AS MATERIALIZED (
    (SELECT *, 1 AS step, strftime(publication_day, '%Y%m%d') AS period
     FROM marked WHERE is_history QUALIFY $is_last_record)
    UNION ALL
    (SELECT *, 2, '20260510' FROM marked WHERE is_backfill QUALIFY $is_last_record)
    UNION ALL
    (SELECT *, 3, '20260510' FROM marked WHERE NOT is_history AND NOT is_backfill
     QUALIFY $is_last_record)
)
SELECT * EXCLUDE (step_no)
FROM ($cells_by_step)
QUALIFY step_no = max(step_no) OVER (PARTITION BY $cell_key)
