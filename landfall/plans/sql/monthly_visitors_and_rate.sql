WITH months AS (
    SELECT month_start, sum(total_n)::BIGINT AS visitors
    FROM typed_arrivals
    WHERE month_start IS NOT NULL AND total_n >= 0
    GROUP BY ALL
), calendar AS (
    SELECT *, month_start + unnest(range(day(last_day(month_start))))::INT AS on_day FROM months
), quotes AS (
    SELECT row_number() OVER () AS quote_no, * FROM rate_periods WHERE isfinite(valor) AND valor > 0
)
SELECT month_start, visitors, count(DISTINCT quote_no) AS n_quotes,
    count(DISTINCT on_day) FILTER (quote_no IS NOT NULL)::INT AS days_covered, avg(valor) AS mean_rate
FROM calendar LEFT JOIN quotes ON on_day BETWEEN vigenciadesde AND vigenciahasta
GROUP BY ALL
