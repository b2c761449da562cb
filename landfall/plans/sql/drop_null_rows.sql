SELECT * FROM text_arrivals WHERE total IS NOT NULL AND codigo_iso IS NOT NULL
