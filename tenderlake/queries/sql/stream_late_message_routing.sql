WITH delayed AS (
    SELECT
        (msg_time AT TIME ZONE 'UTC')::DATE AS message_day,
        max(epoch_us(msg_time)) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
            - epoch_us(msg_time) AS delay,
        delay > 86400000000 AS is_late
    FROM raw_messages
)
SELECT
    message_day, count(*) FILTER (NOT is_late) AS on_time_count,
    count(*) FILTER (is_late) AS late_count, max(delay) // 1000000 AS max_delay_seconds
FROM delayed
GROUP BY message_day
