SELECT
    numero_controle,
    count(*) FILTER (source = 'pages') AS page_records,
    bool_or(source = 'bronze') AS in_bronze,
    count(*) FILTER (source = 'topic') AS topic_messages,
    concat_ws(
        ',',
        if(page_records = 0, 'pages', NULL),
        if(NOT in_bronze, 'bronze', NULL),
        if(topic_messages = 0, 'topic', NULL)
    ) AS missing_from
FROM (
    SELECT numero_controle, 'pages' AS source FROM ($page_records) WHERE is_valid
    UNION ALL SELECT numero_controle, 'bronze' FROM bronze_docs WHERE numero_controle <> ''
    UNION ALL SELECT numero_controle, 'topic' FROM ($valid_messages)
)
GROUP BY numero_controle
HAVING missing_from <> ''
