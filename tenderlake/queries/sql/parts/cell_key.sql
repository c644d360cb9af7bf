target, periodo_inicio, uf, ramo_mei, faixa_valor, situacao_nome, ano, mes
