SELECT row_id, try_cast(regexp_extract(
    COLUMNS('^(femenino|masculino|total)$'), '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INT)
FROM arrivals
