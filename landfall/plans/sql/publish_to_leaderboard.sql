SELECT row_number() OVER (ORDER BY sum(total) DESC, nacionalidad)::INT AS place, nacionalidad,
    sum(total)::BIGINT AS total_visitantes, count(*) AS n_messages
FROM published_arrivals
GROUP BY nacionalidad
QUALIFY place <= 20
