SELECT
    msg_partition, msg_offset, msg_time, msg_key, msg_value, 'silver' AS stage_name,
    if(j IS NULL, 'malformed', 'missing_key') AS reason
FROM ($raw_topic)
WHERE NOT is_valid
