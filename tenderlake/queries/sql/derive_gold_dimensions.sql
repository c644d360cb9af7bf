SELECT numero_controle, valor_total_estimado, faixa_valor, ano, mes FROM ($notices)
