SELECT row_id, a.latitud_longitud, latitud, longitud FROM arrivals a JOIN typed_arrivals USING (row_id)
