SELECT row_number() OVER (ORDER BY total DESC, row_id)::INT AS place, *
FROM complete_arrivals
QUALIFY place <= 10
