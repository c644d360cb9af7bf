WITH payloads AS (SELECT numero_controle AS stored_key, doc AS payload FROM bronze_docs)
SELECT * REPLACE (stored_key AS numero_controle) FROM ($decoded)
