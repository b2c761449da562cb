SELECT max(total) AS max_entradas, min(total) AS min_entradas FROM complete_arrivals
