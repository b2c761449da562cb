SELECT row_id, femenino, total, porcentaje_femenino FROM filled_arrivals
