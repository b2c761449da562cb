WITH bands AS (
    SELECT 0::BIGINT AS band_low, 0::BIGINT AS band_high
    UNION ALL
    SELECT (10 ** zeros)::BIGINT, (10 ** (zeros + 1))::BIGINT - 1 FROM range(10) AS powers(zeros)
)
SELECT year_no AS anio, band_low, band_high, count(*) AS n_records, sum(total_n)::BIGINT AS visitors,
    sum(count(*)) OVER (PARTITION BY year_no ORDER BY band_low DESC)
        / sum(count(*)) OVER (PARTITION BY year_no) * 100 AS pct_at_or_above
FROM typed_arrivals JOIN bands ON total_n BETWEEN band_low AND band_high
WHERE year_no BETWEEN 1900 AND 2100
GROUP BY year_no, band_low, band_high
