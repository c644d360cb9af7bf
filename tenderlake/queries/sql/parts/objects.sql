-- The rows of `payloads` with `j`: their `payload` if it is a JSON object.
SELECT
    *,
    CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END::JSON AS j
FROM payloads
