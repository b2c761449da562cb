SELECT * FROM text_arrivals
