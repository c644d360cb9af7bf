SELECT
    date_trunc('hour', msg_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS message_count,
    count(*) FILTER (j IS NULL) AS malformed_count,
    count(j) FILTER (NOT is_valid) AS keyless_count,
    count(DISTINCT numero_controle) FILTER (is_valid) AS notice_count
FROM ($raw_topic)
GROUP BY ALL
