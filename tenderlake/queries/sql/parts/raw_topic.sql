WITH payloads AS (SELECT *, msg_value AS payload FROM raw_messages)
SELECT * FROM ($decoded)
