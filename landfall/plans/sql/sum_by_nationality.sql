SELECT nacionalidad, sum(total)::BIGINT AS total_entradas FROM complete_arrivals GROUP BY ALL
