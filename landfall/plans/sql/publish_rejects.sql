WITH counts AS (
    SELECT row_id, column_name, raw_text,
        regexp_extract(replace(raw_text, ',', ''), '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS digits
    FROM (UNPIVOT text_arrivals ON femenino, masculino, total INTO NAME column_name VALUE raw_text)
)
SELECT row_id, column_name, raw_text, if(digits = '', 'not_integer', 'too_large') AS reason
FROM counts
WHERE try_cast(digits AS INT) IS NULL
