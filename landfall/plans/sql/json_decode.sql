WITH numbers AS (
    SELECT *, try_cast(regexp_extract(COLUMNS('^(latitud|longitud)$'),
        '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1) AS DOUBLE) AS "\1_n"
    FROM json_records
)
SELECT shard_id, msg_offset,
    try_cast(regexp_extract(anio, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INT) AS anio,
    mes, nacionalidad, codigo_iso, femenino, masculino, total,
    CASE WHEN isfinite(latitud_n) THEN latitud_n END AS latitud,
    CASE WHEN isfinite(longitud_n) THEN longitud_n END AS longitud
FROM numbers
