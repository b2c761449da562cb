SELECT * FROM filled_arrivals ORDER BY total DESC, row_id
