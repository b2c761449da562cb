WITH listed AS (SELECT * FROM monthly_sums WHERE nacionalidad IN (SELECT nombre FROM country_codes))
SELECT a.nacionalidad AS nationality_a, b.nacionalidad AS nationality_b, count(*)::INT AS n_months,
    CASE WHEN min(a.visitors) < max(a.visitors) AND min(b.visitors) < max(b.visitors)
        THEN corr(a.visitors, b.visitors) END AS correlation
FROM listed a JOIN listed b ON a.month_start = b.month_start AND a.nacionalidad < b.nacionalidad
GROUP BY a.nacionalidad, b.nacionalidad
HAVING count(*) >= 12
