SELECT letter_id, letter.msg_key, failed_at, min(msg_time) AS recovered_at
FROM dead_letters AS letter
LEFT JOIN ($valid_messages)
    ON numero_controle = letter.msg_key
    AND msg_time > failed_at AND msg_time <= failed_at + INTERVAL 168 HOUR
WHERE stage_name = 'silver' AND letter.msg_key <> ''
GROUP BY ALL
