SELECT row_id, femenino_n AS femenino, masculino_n AS masculino, total_n AS total FROM typed_arrivals
