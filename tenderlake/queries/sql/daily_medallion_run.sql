WITH counted AS (
    SELECT *, periodo_inicio AS period
    FROM ($page_records) JOIN ($request_windows) USING (run_id)
    WHERE periodo_inicio IS NOT NULL AND numero_controle <> ''
    QUALIFY row_number() OVER (
        PARTITION BY numero_controle ORDER BY fetched_at DESC, fetch_id DESC, item_position DESC
    ) = 1
)
$gold_cells
