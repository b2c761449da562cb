WITH headers AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS column_name
    FROM csv_rows
    WHERE is_header AND line <> ''
), cells AS (
    SELECT h.*, d.line_no, trim(nullif(d.fields[column_no], ''), ' ') AS cell
    FROM headers h
    LEFT JOIN csv_rows d ON d.file_id = h.file_id AND NOT d.is_header AND d.fields IS NOT NULL
)
SELECT file_id, column_no, column_name,
    CASE WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) AND count(try_cast(cell AS INT)) = count(cell)
            THEN 'int'
        WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) AND count(try_cast(cell AS BIGINT)) = count(cell)
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
            THEN 'double'
        ELSE 'string' END AS data_type,
    count(cell) AS n_values, count(cell) < count(line_no) AS has_nulls
FROM cells
GROUP BY ALL
