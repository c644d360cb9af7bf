WITH judged AS (
    SELECT
        *,
        CASE
            WHEN ano NOT BETWEEN 2020 AND 2100 OR mes NOT BETWEEN 1 AND 12
                OR dia NOT BETWEEN 1 AND 31 THEN 'out_of_range'
            WHEN ano IS NULL OR mes IS NULL OR dia IS NULL THEN 'today'
            WHEN try(make_date(ano, mes, dia)) IS NULL THEN 'impossible_date'
            ELSE 'explicit'
        END AS verdict
    FROM run_requests
)
SELECT
    run_id,
    verdict,
    CASE verdict
        WHEN 'explicit' THEN printf('%04d%02d%02d', ano, mes, dia)
        WHEN 'today' THEN strftime(triggered_at AT TIME ZONE 'UTC', '%Y%m%d')
    END AS periodo_inicio,
    periodo_inicio AS periodo_fim,
    upper(nullif(uf, '')) AS uf_filter
FROM judged
