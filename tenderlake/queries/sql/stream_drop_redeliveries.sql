SELECT msg_partition, min(msg_offset) AS msg_offset, msg_time, msg_key, msg_value
FROM raw_messages
GROUP BY ALL
