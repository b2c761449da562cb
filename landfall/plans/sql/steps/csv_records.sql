-- Every data line, read by its own file's header.
SELECT d.file_id, d.line_no, list_contains(h.fields, 'Total') AS has_total,
    CASE WHEN d.fields IS NULL OR h.fields IS NULL THEN 'bad_quotes'
        WHEN len(d.fields) < len(h.fields) THEN 'short'
        WHEN len(d.fields) > len(h.fields) THEN 'long'
        ELSE 'ok' END AS status,
    nullif(d.fields[list_position(h.fields, 'Año')], '') AS anio,
    nullif(d.fields[list_position(h.fields, 'Mes')], '') AS mes,
    nullif(d.fields[list_position(h.fields, 'Nacionalidad')], '') AS nacionalidad,
    nullif(d.fields[least(list_position(h.fields, 'Codigo Iso 3166'),
        list_position(h.fields, 'Código Iso 3166'), list_position(h.fields, 'Codigo_Iso'))], '')
        AS codigo_iso,
    nullif(d.fields[list_position(h.fields, 'Femenino')], '') AS femenino,
    nullif(d.fields[list_position(h.fields, 'Masculino')], '') AS masculino,
    nullif(d.fields[list_position(h.fields, 'Indefinido')], '') AS indefinido,
    nullif(d.fields[list_position(h.fields, 'Total')], '') AS total,
    nullif(d.fields[list_position(h.fields, 'Latitud - Longitud')], '') AS latitud_longitud
FROM csv_rows d JOIN csv_rows h ON h.file_id = d.file_id AND h.is_header AND NOT d.is_header
