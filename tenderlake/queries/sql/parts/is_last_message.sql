row_number() OVER (
    PARTITION BY numero_controle ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
) = 1
