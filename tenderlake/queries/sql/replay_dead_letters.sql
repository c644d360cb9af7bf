WITH letters AS (
    WITH payloads AS (SELECT *, msg_value AS payload FROM dead_letters WHERE stage_name = 'silver')
    SELECT * FROM ($decoded)
),
stored AS ($last_messages),
written AS (
    SELECT letters.*
    FROM letters LEFT JOIN stored USING (numero_controle)
    WHERE letters.is_valid AND coalesce(failed_at > msg_time, true)
    QUALIFY row_number() OVER (
        PARTITION BY numero_controle ORDER BY failed_at DESC, letter_id DESC
    ) = 1
)
SELECT
    letters.letter_id,
    CASE
        WHEN letters.letter_id IS DISTINCT FROM written.letter_id THEN 'superseded'
        WHEN stored.is_valid THEN 'replaced'
        ELSE 'inserted'
    END AS outcome,
    numero_controle,
    if(written.is_valid, written.situacao_nome, stored.situacao_nome) AS situacao_nome,
    if(written.is_valid, written.valor_total_estimado, stored.valor_total_estimado)
        AS valor_total_estimado
FROM letters LEFT JOIN stored USING (numero_controle) LEFT JOIN written USING (numero_controle)
WHERE letters.is_valid
UNION ALL
SELECT letter_id, 'invalid', NULL, NULL, NULL FROM letters WHERE NOT is_valid
