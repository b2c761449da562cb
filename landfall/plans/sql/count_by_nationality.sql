SELECT nacionalidad, count(*) AS n_records FROM text_arrivals GROUP BY ALL
