SELECT column_name, count(field) AS n_filled, count(*) - count(field) AS n_missing,
    count(DISTINCT field) AS n_distinct, min(field) AS min_text, max(field) AS max_text,
    max(length(field))::INT AS max_length
FROM text_arrivals UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
GROUP BY ALL
UNION ALL
SELECT column_name, 0, 0, 0, NULL, NULL, NULL
FROM (DESCRIBE arrivals)
WHERE column_name <> 'row_id' AND NOT EXISTS (FROM arrivals)
