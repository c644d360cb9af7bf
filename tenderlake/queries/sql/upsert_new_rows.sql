SELECT $flat_columns, min(msg_time) OVER (PARTITION BY numero_controle) AS first_seen
FROM ($valid_messages) ANTI JOIN bronze_docs USING (numero_controle)
QUALIFY $is_last_message
