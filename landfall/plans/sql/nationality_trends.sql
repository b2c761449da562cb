WITH series AS (
    SELECT *, date_diff('month', min(month_start) OVER (PARTITION BY nacionalidad), month_start) AS elapsed
    FROM monthly_sums
)
SELECT nacionalidad, count(*)::INT AS n_months, regr_slope(visitors, elapsed) AS slope,
    regr_intercept(visitors, elapsed) AS intercept,
    CASE WHEN min(visitors) < max(visitors) THEN regr_r2(visitors, elapsed) END AS r_squared
FROM series
GROUP BY nacionalidad
HAVING count(*) >= 3
