WITH measured AS (
    SELECT row_id, nacionalidad, a.latitud, a.longitud,
        [6371 * acos(greatest(-1, least(1, sin(radians(p[1])) * sin(radians(u.latitud))
            + cos(radians(p[1])) * cos(radians(u.latitud)) * cos(radians(p[2] - u.longitud)))))
            FOR p IN [[a.latitud, a.longitud], [a.longitud, a.latitud]]] AS km
    FROM typed_arrivals a JOIN usual_places u USING (nacionalidad)
    WHERE on_map
)
SELECT * EXCLUDE km, km[1] AS distance_km, abs(longitud) <= 90 AND km[2] <= 2000 AS is_swapped
FROM measured
WHERE km[1] > 2000
