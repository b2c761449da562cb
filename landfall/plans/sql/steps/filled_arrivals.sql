-- Every record, with its gaps filled.
SELECT row_id, year_no AS anio, mes, nacionalidad, codigo_iso,
    if(a.femenino IS NULL, 0, femenino_n) AS femenino,
    if(a.masculino IS NULL, 0, masculino_n) AS masculino,
    coalesce(a.indefinido, 'Desconocido') AS indefinido,
    if(a.total IS NULL, 0, total_n) AS total,
    latitud_longitud,
    if(a.femenino IS NULL, 0, femenino_n) / nullif(total_n, 0) * 100 AS porcentaje_femenino
FROM typed_arrivals a
