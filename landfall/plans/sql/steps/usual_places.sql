-- The place that each nationality's records name most often.
SELECT nacionalidad, latitud, longitud
FROM typed_arrivals
WHERE on_map
GROUP BY nacionalidad, latitud, longitud
QUALIFY row_number() OVER (PARTITION BY nacionalidad ORDER BY count(*) DESC, latitud, longitud) = 1
