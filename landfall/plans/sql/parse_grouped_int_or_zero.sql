SELECT row_id, femenino, masculino, total FROM filled_arrivals
