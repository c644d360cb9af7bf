WITH ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY numero_controle ORDER BY collected_at, record_id) AS place,
        place - row_number() OVER (
            PARTITION BY numero_controle, situacao_nome ORDER BY collected_at, record_id
        ) AS island
    FROM (SELECT DISTINCT * FROM ($sightings))
),
spells AS (
    SELECT
        numero_controle, situacao_nome, min(place) AS first_place, min(collected_at) AS valid_from,
        count(*) AS sightings
    FROM ranked
    GROUP BY numero_controle, situacao_nome, island
)
SELECT
    numero_controle, (row_number() OVER in_order)::INT AS spell_no, situacao_nome, valid_from,
    lead(valid_from) OVER in_order AS valid_to, sightings
FROM spells
WINDOW in_order AS (PARTITION BY numero_controle ORDER BY first_place)
