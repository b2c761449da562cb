-- The text fields, and beside them what each reads as.
WITH parsed AS (
    SELECT *,
        try_cast(regexp_extract(anio, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INT) AS year_no,
        list_position(
            ['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre',
             'octubre', 'noviembre', 'diciembre'],
            lower(regexp_extract(mes, '^[[:space:]]*([A-Za-z]+)[[:space:]]*$', 1))) AS month_no,
        lpad(codigo_iso, greatest(length(codigo_iso), 3)::INT, '0') AS code,
        try_cast(regexp_extract(replace(COLUMNS('^(femenino|masculino|indefinido|total)$'), ',', ''),
            '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INT) AS "\1_n",
        [try_cast(regexp_extract(piece,
            '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1) AS DOUBLE)
            FOR piece IN string_split(latitud_longitud, ',')] AS pair
    FROM text_arrivals
)
SELECT *,
    make_date(CASE WHEN year_no BETWEEN 1900 AND 2100 THEN year_no END, month_no, 1) AS month_start,
    len(pair) = 2 AND isfinite(pair[1]) AND isfinite(pair[2]) AS has_pair,
    CASE WHEN has_pair THEN pair[1] END AS latitud,
    CASE WHEN has_pair THEN pair[2] END AS longitud,
    coalesce(abs(latitud) <= 90 AND abs(longitud) <= 180 AND (latitud <> 0 OR longitud <> 0), false)
        AS on_map,
    (femenino IS NULL OR femenino_n IS NOT NULL) AND (masculino IS NULL OR masculino_n IS NOT NULL)
        AND (total IS NULL OR total_n IS NOT NULL) AS is_readable
FROM parsed
