WITH flat_feed AS (
    WITH untyped AS (SELECT $flat_columns, value_text, msg_time, msg_partition, msg_offset
                     FROM ($valid_transformed))
    $typed
),
counted AS (
    SELECT *, '20260510' AS period
    FROM (
        SELECT *, 1 AS precedence FROM ($valid_messages)
        UNION ALL BY NAME
        SELECT *, 0 AS precedence FROM flat_feed
    )
    QUALIFY row_number() OVER (
        PARTITION BY numero_controle
        ORDER BY msg_time DESC, precedence DESC, msg_partition DESC, msg_offset DESC
    ) = 1
)
$gold_cells
