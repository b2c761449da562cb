SELECT row_number() OVER (ORDER BY sum(total) DESC, nacionalidad)::INT AS place, nacionalidad,
    sum(total)::BIGINT AS total_entradas
FROM complete_arrivals
GROUP BY nacionalidad
QUALIFY place <= 10
