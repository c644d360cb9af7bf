WITH records AS MATERIALIZED (
    SELECT
        *,
        periodo_inicio AS period,
        row_number() OVER (ORDER BY fetched_at, fetch_id, item_position) AS turn,
        1 + (fetched_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00')::INT
            + (fetched_at >= TIMESTAMPTZ '2026-05-25 00:00:00+00')::INT AS step
    FROM ($page_records) JOIN ($request_windows) USING (run_id)
    WHERE periodo_inicio IS NOT NULL AND numero_controle <> ''
),
fields AS (
    SELECT *, if($json_type = 'number', field_value::DOUBLE::VARCHAR, field_value::VARCHAR) AS plain
    FROM (
        SELECT numero_controle, turn, step, field_name, json_extract(j, '/' || field_name) AS field_value
        FROM (SELECT *, unnest(json_keys(j)) AS field_name FROM records)
    )
),
compared AS (
    SELECT
        *,
        turn = min(turn) OVER (PARTITION BY numero_controle) AS is_new,
        lag(field_value) OVER same_field AS earlier,
        coalesce(
            plain = lag(plain) OVER same_field
            OR json_type(field_value) = 'OBJECT'
                AND json_contains(field_value, earlier) AND json_contains(earlier, field_value),
            false
        ) AS is_same
    FROM fields
    WINDOW same_field AS (PARTITION BY numero_controle, field_name ORDER BY turn)
),
given AS MATERIALIZED (
    SELECT * FROM records QUALIFY turn = max(turn) OVER (PARTITION BY numero_controle, step)
),
upserts AS (
    SELECT step, 'contratacoes_raw' AS table_name, is_new, NOT bool_and(is_same) AS differs
    FROM compared GROUP BY step, turn, is_new
    UNION ALL
    SELECT
        step, 'contratacoes_processadas', lag(step) OVER same_key IS NULL,
        row($flat_columns) IS DISTINCT FROM lag(row($flat_columns)) OVER same_key
    FROM given WINDOW same_key AS (PARTITION BY numero_controle ORDER BY step)
    UNION ALL
    SELECT
        step_no, target, lag(step_no) OVER same_cell IS NULL,
        measures IS DISTINCT FROM lag(measures) OVER same_cell
    FROM (
        SELECT *, [total_contratacoes, valor_total, valor_maximo, orgaos_distintos] AS measures
        FROM ($cells_by_step)
    )
    WINDOW same_cell AS (PARTITION BY $cell_key ORDER BY step_no)
)
SELECT
    step AS run_no,
    table_name,
    count(*) FILTER (is_new) AS inseridos,
    count(*) FILTER (differs AND NOT is_new) AS atualizados,
    sum(inseridos) OVER (PARTITION BY table_name ORDER BY step)::BIGINT AS total_documentos
FROM (
    SELECT step, unnest([
        'contratacoes_raw', 'contratacoes_processadas', 'gold_area_de_servico', 'gold_estado',
        'gold_faixa_de_valor', 'gold_situacao', 'gold_por_mes'
    ]) AS table_name
    FROM (VALUES (1), (2), (3)) steps(step)
) LEFT JOIN upserts USING (step, table_name)
GROUP BY step, table_name
