WITH months AS (
    SELECT row_number() OVER (ORDER BY sum(total_n) DESC, month_start)::INT AS place, month_start,
        sum(total_n)::BIGINT AS visitors, count(*) AS n_records
    FROM typed_arrivals
    WHERE month_start IS NOT NULL AND total_n >= 0
    GROUP BY month_start
), leaders AS (
    SELECT month_start, first(nacionalidad ORDER BY visitors DESC, nacionalidad) AS top_nationality,
        max(visitors) AS top_visitors
    FROM monthly_sums
    GROUP BY ALL
)
SELECT * FROM months LEFT JOIN leaders USING (month_start) WHERE place <= 10
