WITH kept AS (
    SELECT 'fill_plain' AS recipe, year_no,
        CASE WHEN total IS NULL THEN 0 WHEN total NOT LIKE '%,%' THEN total_n END AS amount
    FROM typed_arrivals
    UNION ALL
    SELECT 'fill', anio, total FROM filled_arrivals
    UNION ALL
    SELECT 'drop', anio, total FROM complete_arrivals
    UNION ALL
    SELECT 'publish', year_no, coalesce(total_n, 0) FROM typed_arrivals WHERE is_readable
)
SELECT recipe, year_no AS anio, count(*) AS n_records, count(*) - count(amount) AS n_unreadable,
    sum(amount)::BIGINT AS visitors
FROM kept
GROUP BY ALL
