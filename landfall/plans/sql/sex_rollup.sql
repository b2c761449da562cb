SELECT ['continent_year', 'continent', 'year', 'all'][grouping(continente, year_no) + 1] AS grain,
    continente, year_no AS anio, count(*) AS n_records,
    coalesce(sum(femenino_n), 0)::BIGINT AS femenino, coalesce(sum(masculino_n), 0)::BIGINT AS masculino,
    coalesce(sum(total_n), 0)::BIGINT AS total,
    coalesce(sum(femenino_n), 0) / nullif(sum(total_n), 0) * 100 AS porcentaje_femenino
FROM typed_arrivals LEFT JOIN country_codes c ON c.codigo_iso = code
GROUP BY CUBE (continente, year_no)
HAVING count(*) > 0
