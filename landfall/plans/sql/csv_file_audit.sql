WITH contents AS (
    SELECT file_id, list(line ORDER BY line) FILTER (NOT is_header) AS lines FROM csv_rows GROUP BY ALL
)
SELECT file_id, coalesce(len(lines), 0) AS n_data_lines,
    coalesce(len(list_distinct(lines)), 0) AS n_distinct_lines,
    CASE WHEN len(lines) > 0 THEN nullif(min(file_id) OVER (PARTITION BY lines), file_id) END AS copy_of
FROM contents
