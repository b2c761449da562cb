-- The delimited messages with their seven fields.
WITH cut AS (
    SELECT *, string_split(body, ',') AS texts,
        [try_cast(regexp_extract(piece, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INT)
            FOR piece IN string_split(body, ',')] AS integers
    FROM message_texts
    WHERE topic = 'text'
)
SELECT shard_id, msg_offset, sent_at, integers[1] AS anio, texts[2] AS mes, texts[3] AS nacionalidad,
    texts[4] AS codigo_iso, integers[5] AS femenino, integers[6] AS masculino, integers[7] AS total
FROM cut
