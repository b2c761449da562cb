-- The records that have a total and a code.
SELECT row_id, year_no AS anio, mes, nacionalidad, codigo_iso, femenino_n AS femenino,
    masculino_n AS masculino, total_n AS total, latitud_longitud
FROM typed_arrivals a
WHERE a.total IS NOT NULL AND codigo_iso IS NOT NULL
