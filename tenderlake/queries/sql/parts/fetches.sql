WITH payloads AS (SELECT *, CASE WHEN http_status = 200 THEN body_text END AS payload FROM api_pages)
SELECT *, CASE WHEN json_type(j, '/data') = 'ARRAY' THEN json_extract(j, '$.data[*]') END AS items
FROM ($objects)
