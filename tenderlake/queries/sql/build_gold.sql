WITH counted AS (
    SELECT *, '20260510' AS period FROM ($valid_transformed) QUALIFY $is_last_message
)
$gold_cells
