WITH rules AS (
    SELECT
        *,
        CASE WHEN match_mode IN ('word', 'word_start') THEN '(^|[^\pL\p{Nd}])' ELSE '' END
            || regexp_escape(lower(term))
            || CASE WHEN match_mode = 'word' THEN '(\z|[^\pL\p{Nd}])' ELSE '' END AS pattern
    FROM sector_rules
    WHERE term <> ''
),
candidates AS MATERIALIZED (
    SELECT numero_controle, lower(objeto_compra) AS text, rules.*
    FROM ($notices) JOIN rules ON contains(lower(objeto_compra), lower(term))
)
SELECT numero_controle, rule_set, rule_label, rule_id
FROM candidates
WHERE regexp_matches(text, pattern)
QUALIFY row_number() OVER (PARTITION BY numero_controle, rule_set ORDER BY priority, rule_id) = 1
