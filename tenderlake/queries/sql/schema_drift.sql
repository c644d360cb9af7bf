WITH messages AS (
    SELECT *, date_trunc('month', msg_time AT TIME ZONE 'UTC')::DATE AS month_start
    FROM ($raw_topic)
    WHERE j IS NOT NULL
),
parents AS (
    SELECT month_start, msg_time, field_path, json_extract(j, '/' || field_path) AS field_value
    FROM (SELECT *, unnest(json_keys(j)) AS field_path FROM messages)
),
fields AS (
    SELECT * FROM parents
    UNION ALL
    SELECT month_start, msg_time, field_path || '.' || child, json_extract(field_value, '/' || child)
    FROM (SELECT *, unnest(json_keys(field_value)) AS child FROM parents)
)
SELECT
    month_start, field_path, $json_type AS json_type, count(*) AS message_count,
    count(*) / any_value(total) AS message_share, min(msg_time) AS first_seen
FROM fields JOIN (SELECT month_start, count(*) AS total FROM messages GROUP BY ALL) USING (month_start)
GROUP BY ALL
