SELECT
    topic_name,
    msg_partition,
    count(*) AS message_count,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - message_count AS skipped_offsets,
    count(*) FILTER (NOT is_valid) AS invalid_count,
    count(*) FILTER (is_valid AND msg_key IS DISTINCT FROM numero_controle) AS miskeyed_count
FROM (
    SELECT 'raw' AS topic_name, * FROM ($raw_topic)
    UNION ALL BY NAME
    SELECT 'transformed' AS topic_name, * FROM ($transformed_topic)
)
GROUP BY topic_name, msg_partition
