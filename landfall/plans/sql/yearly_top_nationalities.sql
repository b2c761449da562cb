WITH ranked AS (
    SELECT year_no AS anio,
        row_number() OVER (PARTITION BY year_no ORDER BY sum(total_n) DESC, nacionalidad)::INT AS place,
        nacionalidad, sum(total_n)::BIGINT AS visitors
    FROM typed_arrivals
    WHERE nacionalidad IS NOT NULL AND year_no BETWEEN 1900 AND 2100 AND total_n >= 0
    GROUP BY year_no, nacionalidad
)
SELECT r.*, p.place AS previous_place
FROM ranked r LEFT JOIN ranked p ON p.nacionalidad = r.nacionalidad AND p.anio = r.anio - 1
WHERE r.place <= 10
