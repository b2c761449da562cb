WITH quotes AS (
    SELECT *, coalesce(isfinite(valor) AND valor > 0, false) AS has_value,
        quantile_disc(valor, 0.5) FILTER (has_value AND vigenciadesde IS NOT NULL)
            OVER (PARTITION BY year(vigenciadesde), month(vigenciadesde)) AS usual_rate
    FROM rate_periods
)
SELECT * EXCLUDE has_value,
    CASE WHEN NOT has_value THEN 'no_value'
        WHEN NOT coalesce(vigenciadesde <= vigenciahasta, false) THEN 'bad_period'
        WHEN valor > usual_rate * 2 THEN 'too_high'
        WHEN valor < usual_rate / 2 THEN 'too_low' END AS reason
FROM quotes
WHERE reason IS NOT NULL
