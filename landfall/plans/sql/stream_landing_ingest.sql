WITH checked AS (
    SELECT file_id,
        CASE WHEN status = 'ok' AND has_total THEN try_cast(regexp_extract(
            replace(coalesce(total, '0'), ',', ''), '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INT)
        END AS loaded
    FROM csv_records
)
SELECT f.file_id, count(loaded) AS n_loaded, count(c.file_id) - count(loaded) AS n_rejected,
    coalesce(sum(loaded), 0)::BIGINT AS visitors
FROM (SELECT DISTINCT file_id FROM csv_lines) f LEFT JOIN checked c ON c.file_id = f.file_id
GROUP BY ALL
