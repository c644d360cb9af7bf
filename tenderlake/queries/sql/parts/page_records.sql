WITH payloads AS (
    SELECT
        fetch_id, run_id, pagina, fetched_at,
        generate_subscripts(items, 1)::INT AS item_position, unnest(items)::VARCHAR AS payload
    FROM ($fetches)
)
SELECT * FROM ($decoded) WHERE j IS NOT NULL
