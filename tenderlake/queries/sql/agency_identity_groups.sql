WITH RECURSIVE mentions AS (
    SELECT DISTINCT
        regexp_replace(orgao_entidade.cnpj, '[^0-9]', '', 'g') AS tax_id,
        nullif(lower(trim(orgao_entidade.razao_social, ' ')), '') AS agency,
        nullif(lower(trim(unidade_orgao.municipio_nome, ' ')), '') AS town
    FROM raw_notices
    WHERE tax_id <> ''
),
links AS (
    SELECT DISTINCT one.tax_id AS one_id, other.tax_id AS other_id
    FROM mentions AS one JOIN mentions AS other USING (agency, town)
),
reachable (tax_id, reached) AS (
    SELECT DISTINCT tax_id, tax_id FROM mentions
    UNION
    SELECT tax_id, other_id FROM reachable JOIN links ON one_id = reached
)
SELECT tax_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY tax_id
