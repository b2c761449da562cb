SELECT 'above' AS section, NULL::INT AS place, * FROM rate_periods WHERE valor > 5000
UNION ALL
SELECT 'top', row_number() OVER (ORDER BY valor DESC, vigenciadesde, vigenciahasta)::INT AS place, *
FROM rate_periods
QUALIFY place <= 20
