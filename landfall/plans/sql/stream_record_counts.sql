SELECT nacionalidad, count(*) AS n_messages FROM text_records GROUP BY ALL
