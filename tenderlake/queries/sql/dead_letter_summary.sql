SELECT
    stage_name,
    (failed_at AT TIME ZONE 'UTC')::DATE AS failure_day,
    trim(string_split(error_text, chr(10))[1], ' ') AS error_line,
    count(*) AS letter_count,
    count(DISTINCT batch_id) AS batch_count,
    count(DISTINCT (batch_id, failed_at)) AS try_count,
    count(DISTINCT (msg_key, msg_value)) AS payload_count,
    min(failed_at) AS first_failed,
    max(failed_at) AS last_failed
FROM dead_letters
GROUP BY ALL
