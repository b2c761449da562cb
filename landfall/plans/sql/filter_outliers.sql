SELECT * FROM filled_arrivals WHERE total > 50000
