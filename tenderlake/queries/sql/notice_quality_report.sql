SELECT
    collection_day,
    count(*) AS record_count,
    sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (coalesce(numero_controle, '') = '') AS missing_key,
    count(*) FILTER (NOT regexp_full_match(coalesce(cnpj_orgao, ''), '[0-9]{14}')) AS bad_agency,
    count(*) FILTER (NOT regexp_full_match(coalesce(uf, ''), '[A-Z]{2}')) AS bad_state,
    count(*) FILTER (publication_day IS NULL) AS bad_date,
    count(*) FILTER (year(publication_day) <> ano_compra) AS year_mismatch,
    count(*) FILTER (trim(coalesce(objeto_compra, ''), ' ') = '') AS blank_text,
    count(*) FILTER (value_text IS NULL) AS missing_value,
    count(value_text) FILTER (valor_total_estimado IS NULL) AS unreadable_value
FROM (SELECT *, count(*) AS copies FROM ($flat_records) GROUP BY ALL)
GROUP BY collection_day
