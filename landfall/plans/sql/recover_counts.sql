WITH solved AS (
    SELECT row_id, if(indefinido IS NULL, 0, indefinido_n)::BIGINT AS others,
        CASE WHEN femenino_n IS NULL THEN 'femenino' WHEN masculino_n IS NULL THEN 'masculino'
            ELSE 'total' END AS column_name,
        CASE column_name WHEN 'femenino' THEN a.femenino WHEN 'masculino' THEN a.masculino
            ELSE a.total END AS raw_text,
        CASE column_name WHEN 'femenino' THEN total_n - others - masculino_n
            WHEN 'masculino' THEN total_n - others - femenino_n
            ELSE others + femenino_n + masculino_n END AS recovered
    FROM typed_arrivals a
    WHERE list_count([femenino_n, masculino_n, total_n]) = 2
        AND least(femenino_n, masculino_n, indefinido_n, total_n) >= 0
)
SELECT row_id, column_name, raw_text, recovered::INT AS recovered
FROM solved
WHERE solved.recovered BETWEEN 0 AND 2147483647
