-- The records that are sent as messages.
SELECT anio, mes, nacionalidad, codigo_iso, coalesce(femenino_n, 0) AS femenino,
    coalesce(masculino_n, 0) AS masculino, coalesce(total_n, 0) AS total, latitud, longitud
FROM typed_arrivals
WHERE is_readable
