SELECT section, place::INT AS place, row_id, anio, mes, nacionalidad, amount::BIGINT AS amount
FROM (
    SELECT 'records_per_year' AS section, row_number() OVER (ORDER BY anio NULLS FIRST) AS place, anio,
        count(*) AS amount
    FROM complete_arrivals GROUP BY anio
    UNION ALL BY NAME
    SELECT 'max_entradas' AS section, max(total) AS amount FROM complete_arrivals
    UNION ALL BY NAME
    SELECT 'min_entradas' AS section, min(total) AS amount FROM complete_arrivals
    UNION ALL BY NAME
    SELECT 'high_months' AS section, row_id, anio, mes, nacionalidad, total AS amount
    FROM complete_arrivals WHERE total > 5000
    UNION ALL BY NAME
    SELECT 'top_rows' AS section, row_number() OVER (ORDER BY total DESC, row_id) AS place, row_id,
        anio, mes, nacionalidad, total AS amount
    FROM complete_arrivals QUALIFY place <= 10
    UNION ALL BY NAME
    SELECT 'top_nationalities' AS section,
        row_number() OVER (ORDER BY sum(total) DESC, nacionalidad) AS place, nacionalidad,
        sum(total) AS amount
    FROM complete_arrivals GROUP BY nacionalidad QUALIFY place <= 10
)
