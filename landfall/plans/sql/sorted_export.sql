SELECT row_id, row_number() OVER (ORDER BY total DESC, row_id) AS place, nacionalidad, total
FROM filled_arrivals
