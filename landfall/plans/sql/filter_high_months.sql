SELECT row_id, total, anio, mes, nacionalidad FROM complete_arrivals WHERE total > 5000
