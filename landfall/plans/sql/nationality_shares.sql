WITH totals AS (
    SELECT nacionalidad, sum(total_n)::BIGINT AS visitors
    FROM typed_arrivals
    WHERE nacionalidad IS NOT NULL AND total_n >= 0
    GROUP BY ALL
)
SELECT nacionalidad, row_number() OVER ranking::INT AS place, visitors,
    visitors / nullif(sum(visitors) OVER (), 0) * 100 AS share_pct,
    sum(visitors) OVER ranking / nullif(sum(visitors) OVER (), 0) * 100 AS cumulative_pct,
    visitors > 50000 AS is_major
FROM totals
WINDOW ranking AS (ORDER BY visitors DESC, nacionalidad)
