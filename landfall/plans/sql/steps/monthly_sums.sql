-- The usable records per nationality and calendar month.
SELECT nacionalidad, year_no AS anio, month_no, month_start, count(*) AS n_records,
    sum(total_n)::BIGINT AS visitors, max(total_n) AS max_total
FROM typed_arrivals
WHERE nacionalidad IS NOT NULL AND month_start IS NOT NULL AND total_n >= 0
GROUP BY nacionalidad, year_no, month_no, month_start
