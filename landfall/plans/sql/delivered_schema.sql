WITH headed AS (
    SELECT file_id, coalesce(if(line = '', NULL, fields), []) AS names FROM csv_rows WHERE is_header
), files AS (
    SELECT *, min(file_id) OVER alike AS layout_id, count(*) OVER alike AS n_files,
        ['Año', 'Mes', 'Nacionalidad', 'Codigo Iso 3166', 'Femenino', 'Masculino', 'Indefinido', 'Total',
            'Latitud - Longitud'] AS usual,
        ['Código Iso 3166', 'Codigo_Iso'] AS variants
    FROM headed
    WINDOW alike AS (PARTITION BY names)
), cells AS (
    SELECT h.*, trim(nullif(d.fields[column_no], ''), ' ') AS cell
    FROM (SELECT *, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name FROM files) h
    LEFT JOIN csv_rows d ON d.file_id = h.file_id AND NOT d.is_header
)
SELECT layout_id, n_files, column_no, column_name,
    CASE WHEN column_name IN usual THEN 'standard' WHEN column_name IN variants THEN 'renamed'
        ELSE 'extra' END AS status,
    CASE WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) AND count(try_cast(cell AS INT)) = count(cell)
            THEN 'int'
        WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) AND count(try_cast(cell AS BIGINT)) = count(cell)
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
            THEN 'double'
        ELSE 'string' END AS data_type
FROM cells
GROUP BY ALL
UNION ALL
SELECT DISTINCT layout_id, n_files, NULL, wanted, 'missing', NULL
FROM (SELECT *, unnest(usual) AS wanted FROM files)
WHERE NOT list_has_any(names, if(wanted = 'Codigo Iso 3166', variants || [wanted], [wanted]))
