SELECT row_id, if(on_map, a.latitud, u.latitud) AS latitud, if(on_map, a.longitud, u.longitud) AS longitud,
    CASE WHEN on_map THEN 'own' WHEN u.latitud IS NOT NULL THEN 'filled' ELSE 'none' END AS origin
FROM typed_arrivals a LEFT JOIN usual_places u USING (nacionalidad)
