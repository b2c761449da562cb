WITH pairs AS (
    SELECT code, nacionalidad, count(*) AS n
    FROM typed_arrivals
    WHERE code IS NOT NULL AND nacionalidad IS NOT NULL
    GROUP BY ALL
)
SELECT code AS codigo_iso, sum(n)::BIGINT AS n_records, count(*) AS n_names,
    first(nacionalidad ORDER BY n DESC, nacionalidad) AS usual_name, nombre AS listed_name,
    sum(if(nacionalidad = nombre, 0, n))::BIGINT AS n_conflicts
FROM pairs LEFT JOIN country_codes c ON c.codigo_iso = code
GROUP BY code, nombre
