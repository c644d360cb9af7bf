-- The rows of `payloads` with the flat fields of their raw JSON record.
WITH located AS (
    SELECT
        *,
        [
            '/numeroControle', '/orgaoEntidade/cnpj', '/orgaoEntidade/razaoSocial',
            '/unidadeOrgao/municipioNome', '/unidadeOrgao/ufSigla', '/dataPublicacao', '/anoCompra',
            '/objetoCompra', '/modalidadeId', '/modalidadeNome', '/situacaoCompraId',
            '/situacaoCompraNome', '/valorTotalEstimado'
        ] AS paths
    FROM ($objects)
)
SELECT * FROM ($fields_at_paths)
