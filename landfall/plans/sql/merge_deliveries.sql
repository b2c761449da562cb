WITH records AS (
    SELECT delivered, nacionalidad,
        try_cast(regexp_extract(anio, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INT) AS year_no,
        try_cast(regexp_extract(replace(total, ',', ''), '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1)
            AS INT) AS total_n
    FROM (
        SELECT false AS delivered, anio, nacionalidad, total FROM arrivals
        UNION ALL
        SELECT true, anio, nacionalidad, total FROM csv_records WHERE status = 'ok'
    )
)
SELECT year_no AS anio, nacionalidad, count(*) AS n_records, sum(total_n)::BIGINT AS visitors,
    CASE WHEN bool_and(delivered) THEN 'inserted' WHEN bool_or(delivered) THEN 'updated'
        ELSE 'unchanged' END AS status
FROM records
WHERE nacionalidad <> '' AND year_no BETWEEN 1900 AND 2100 AND total_n >= 0
GROUP BY ALL
