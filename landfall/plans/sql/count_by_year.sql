SELECT anio, count(*) AS n_records FROM complete_arrivals GROUP BY ALL
