SELECT column_name, count(number) AS n_values, avg(number) AS mean, stddev_samp(number) AS stddev,
    min(number) AS min_value, max(number) AS max_value
FROM unnest(['anio', 'femenino', 'masculino', 'total', 'porcentaje_femenino']) AS wanted(column_name)
LEFT JOIN (
    UNPIVOT filled_arrivals ON anio, femenino, masculino, total, porcentaje_femenino
    INTO NAME column_name VALUE number
) USING (column_name)
GROUP BY ALL
