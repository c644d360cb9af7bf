WITH described AS (SELECT *, lower(trim(objeto_compra, ' ')) AS description FROM ($notices))
SELECT
    this.numero_controle,
    later.numero_controle AS successor,
    (later.publication_day - this.publication_day)::INT AS days_later,
    later.valor_total_estimado AS successor_valor
FROM described AS this
LEFT JOIN described AS later
    ON later.cnpj_orgao = nullif(this.cnpj_orgao, '')
    AND later.municipio_nome = nullif(this.municipio_nome, '')
    AND later.description = nullif(this.description, '')
    AND later.publication_day - this.publication_day BETWEEN 1 AND 60
WHERE this.situacao_nome IN ('Revogada', 'Anulada')
QUALIFY row_number() OVER (PARTITION BY this.numero_controle ORDER BY days_later, successor) = 1
