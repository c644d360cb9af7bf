row_number() OVER (PARTITION BY numero_controle ORDER BY collected_at DESC, record_id DESC) = 1
