count(*) AS total_contratacoes, round(coalesce(sum(exact_value), 0), 2)::DOUBLE AS valor_total
