SELECT nacionalidad, (month_start + INTERVAL 1 MONTH)::DATE AS gap_start,
    (next_start - INTERVAL 1 MONTH)::DATE AS gap_end,
    date_diff('month', month_start, next_start)::INT - 1 AS n_months
FROM (
    SELECT *, lead(month_start) OVER (PARTITION BY nacionalidad ORDER BY month_start) AS next_start
    FROM monthly_sums
)
WHERE n_months > 0
