SELECT m.nacionalidad, m.month_start, m.visitors,
    max(e.visitors) FILTER (e.month_start = m.month_start - INTERVAL 1 YEAR) AS prior_visitors,
    (m.visitors - prior_visitors) / nullif(prior_visitors, 0) * 100 AS growth_pct,
    sum(e.visitors) FILTER (e.anio = m.anio)::BIGINT AS year_to_date,
    sum(e.visitors) FILTER (e.month_start > m.month_start - INTERVAL 1 YEAR)::BIGINT AS trailing_year
FROM monthly_sums m
JOIN monthly_sums e ON e.nacionalidad = m.nacionalidad AND e.month_start <= m.month_start
GROUP BY m.nacionalidad, m.month_start, m.visitors
