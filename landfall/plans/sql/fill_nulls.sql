SELECT * REPLACE (coalesce(femenino, '0') AS femenino, coalesce(masculino, '0') AS masculino,
    coalesce(indefinido, 'Desconocido') AS indefinido, coalesce(total, '0') AS total)
FROM text_arrivals
