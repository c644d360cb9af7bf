-- The built-in stems of each sector.
WITH stems (sector, stem) AS (
    SELECT 'Obras', unnest(['obra', 'constru', 'reforma', 'paviment', 'calçament', 'edificaç'])
    UNION ALL SELECT 'TI', unnest(
        ['software', 'sistema', 'tecnologia', 'informátic', 'ti ', 'suporte técnico', 'hardware'])
    UNION ALL SELECT 'Serviços', unnest(
        ['serviç', 'manutenç', 'limpeza', 'vigilânc', 'conservaç', 'lavanderia', 'portaria', 'copeira'])
    UNION ALL SELECT 'Compras', unnest(
        ['aquisiç', 'forneciment', 'material', 'equipament', 'produto', 'compra', 'item', 'insumo'])
),
hits AS (
    SELECT
        stem,
        ramo_mei = sector AS has_won,
        count(*) OVER (PARTITION BY numero_controle, sector) = 1 AS is_alone,
        -- A control character marks where the stem starts.
        regexp_matches(replace(lower(objeto_compra), stem, chr(1) || stem), '(^|\PL)\x01')
            AS starts_word
    FROM ($notices) JOIN stems ON contains(lower(objeto_compra), stem)
)
SELECT
    stem,
    sector AS ramo_mei,
    count(has_won) AS hit_count,
    count(*) FILTER (NOT starts_word) AS inside_word_count,
    count(*) FILTER (NOT has_won) AS overruled_count,
    count(*) FILTER (has_won AND is_alone) AS decisive_count
FROM stems LEFT JOIN hits USING (stem)
GROUP BY stem, sector
