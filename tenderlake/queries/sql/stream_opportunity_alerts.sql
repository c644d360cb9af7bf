SELECT subscription_id, numero_controle, min(msg_time) AS matched_at
FROM ($valid_messages) AS message
JOIN alert_subscriptions AS wanted
    ON lower(message.uf) = lower(wanted.uf)
    AND lower(message.municipio_nome) = lower(wanted.municipio_nome)
WHERE situacao_nome = 'Divulgada'
    AND msg_time >= active_from
    AND (active_to IS NULL OR msg_time < active_to)
    AND (ramo_desejado IS NULL OR ramo_desejado = ramo_mei)
    AND (coalesce(search_term, '') = '' OR contains(lower(objeto_compra), lower(search_term)))
    AND (valor_min IS NULL OR valor_total_estimado >= valor_min)
    AND (valor_max IS NULL OR valor_total_estimado <= valor_max)
GROUP BY ALL
