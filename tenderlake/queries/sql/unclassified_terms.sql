SELECT
    term,
    count(*) AS notice_count,
    count(*) FILTER (ramo_mei = 'Outros') AS outros_count,
    outros_count / notice_count AS outros_share
FROM (
    SELECT ramo_mei, unnest(list_distinct(regexp_extract_all(lower(objeto_compra), '\pL+'))) AS term
    FROM ($notices)
)
WHERE length(term) >= 4
GROUP BY term
HAVING outros_count >= 5 AND 2 * outros_count >= notice_count
