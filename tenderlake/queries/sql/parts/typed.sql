-- The rows of `untyped` with their value, keyword sector, publication day and value band.
SELECT
    *,
    CASE
        WHEN regexp_full_match(value_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(value_text AS DOUBLE))
        THEN TRY_CAST(value_text AS DOUBLE)
    END AS valor_total_estimado,
    valor_total_estimado::VARCHAR::DECIMAL(38, 10) AS exact_value,
    CASE
        WHEN regexp_matches(lower(objeto_compra),
            'obra|constru|reforma|paviment|calçament|edificaç') THEN 'Obras'
        WHEN regexp_matches(lower(objeto_compra),
            'software|sistema|tecnologia|informátic|ti |suporte técnico|hardware') THEN 'TI'
        WHEN regexp_matches(lower(objeto_compra),
            'serviç|manutenç|limpeza|vigilânc|conservaç|lavanderia|portaria|copeira') THEN 'Serviços'
        WHEN regexp_matches(lower(objeto_compra),
            'aquisiç|forneciment|material|equipament|produto|compra|item|insumo') THEN 'Compras'
        ELSE 'Outros'
    END AS ramo_mei,
    CASE
        WHEN regexp_matches(data_publicacao, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN TRY_CAST(data_publicacao[:10] AS DATE)
    END AS publication_day,
    CASE
        WHEN valor_total_estimado IS NULL THEN 'Sem valor informado'
        WHEN valor_total_estimado <= 17600 THEN 'Ate R$17.600'
        WHEN valor_total_estimado <= 80000 THEN 'R$17.601 a R$80.000'
        WHEN valor_total_estimado <= 500000 THEN 'R$80.001 a R$500.000'
        ELSE 'Acima de R$500.000'
    END AS faixa_valor,
    ano_compra AS ano,
    month(publication_day)::INT AS mes
FROM untyped
