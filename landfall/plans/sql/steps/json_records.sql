-- The JSON messages with their fields; the year and the coordinates are still text. DuckDB's parser
-- also takes NaN and trailing commas, so these are looked for outside strings.
WITH objects AS (
    SELECT *,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
        THEN body END AS document
    FROM message_texts
    WHERE topic = 'json'
), last_values AS (
    SELECT *,
        [list_reverse(json_extract(document, '$.*'))[list_position(list_reverse(json_keys(document)), wanted)]
            FOR wanted IN ['Año', 'Mes', 'Nacionalidad', 'Codigo Iso 3166', 'Femenino', 'Masculino',
                'Total', 'Latitud', 'Longitud']] AS found
    FROM objects
), converted AS (
    SELECT *,
        [json_extract_string(item, '$') FOR item IN found] AS texts,
        [try_cast(regexp_extract(item::VARCHAR, '^-?[0-9]+$') AS INT) FOR item IN found] AS integers
    FROM last_values
)
SELECT shard_id, msg_offset, sent_at, payload, document IS NOT NULL AS is_object,
    texts[1] AS anio, texts[2] AS mes, texts[3] AS nacionalidad, texts[4] AS codigo_iso,
    integers[5] AS femenino, integers[6] AS masculino, integers[7] AS total,
    texts[8] AS latitud, texts[9] AS longitud,
    len([item FOR item IN found[1:3] IF NOT regexp_matches(item::VARCHAR, '^("|null$|-?[0-9]+$)')]) = 0
        AS is_named_by_text
FROM converted
