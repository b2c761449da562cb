-- Every header and non-empty data line with its unquoted fields, which are null if badly quoted.
WITH marked AS (
    SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS line
    FROM csv_lines
)
SELECT *,
    CASE WHEN regexp_full_match(line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN
        [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1)]
    END AS fields
FROM marked
WHERE is_header OR line <> ''
