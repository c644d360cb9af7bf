-- The filled cells after each of three steps, which bring the notices in `given` by `period`.
SELECT step_no, cells.*
FROM (VALUES (1), (2), (3)) steps(step_no), LATERAL (
    SELECT * FROM (
        WITH counted AS (
            SELECT * FROM given WHERE step <= step_no
            QUALIFY step = max(step) OVER (PARTITION BY numero_controle, period)
        )
        $gold_cells
    ) WHERE target <> 'gold_por_mes'
    UNION ALL
    SELECT * FROM (
        WITH counted AS (
            SELECT * FROM given WHERE step <= step_no
            QUALIFY step = max(step) OVER (PARTITION BY numero_controle)
        )
        $gold_cells
    ) WHERE target = 'gold_por_mes'
) cells
