WITH fresh AS (
    SELECT *
    FROM ($valid_messages)
    WHERE situacao_nome IS NOT NULL
    QUALIFY msg_time = max(msg_time) OVER (
        PARTITION BY msg_partition, numero_controle ORDER BY msg_offset
    )
)
SELECT
    msg_partition, msg_offset, numero_controle,
    lag(situacao_nome) OVER (PARTITION BY msg_partition, numero_controle ORDER BY msg_offset)
        AS old_situacao,
    situacao_nome AS new_situacao, msg_time AS changed_at
FROM fresh
QUALIFY old_situacao <> new_situacao
