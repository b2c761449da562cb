WITH RECURSIVE fit AS (
    SELECT 0 AS iteration, nacionalidad, anio, month_no, month_start, visitors, 1::DOUBLE AS factor
    FROM monthly_sums
    WHERE visitors > 0
    UNION ALL
    SELECT iteration + 1, nacionalidad, anio, month_no, month_start, visitors,
        sum(visitors) OVER same_month / sum(level) OVER same_month
    FROM (
        SELECT *, sum(visitors) OVER same_year / sum(factor) OVER same_year AS level
        FROM fit
        WHERE iteration < 10
        WINDOW same_year AS (PARTITION BY nacionalidad, anio)
    )
    WINDOW same_month AS (PARTITION BY nacionalidad, month_no)
), scales AS (
    SELECT nacionalidad, avg(factor) AS mean_factor
    FROM (SELECT nacionalidad, max(factor) AS factor FROM fit WHERE iteration = 10 GROUP BY nacionalidad, month_no)
    GROUP BY ALL
)
SELECT nacionalidad, month_start, visitors, factor / mean_factor AS seasonal_factor,
    visitors / seasonal_factor AS adjusted
FROM fit JOIN scales USING (nacionalidad)
WHERE iteration = 10
