SELECT floor(latitud / 5)::INT * 5 AS cell_lat, floor(longitud / 5)::INT * 5 AS cell_lon,
    count(*) AS n_records, sum(total_n)::BIGINT AS visitors, count(DISTINCT nacionalidad) AS n_nationalities
FROM typed_arrivals
WHERE on_map AND total_n >= 0
GROUP BY ALL
