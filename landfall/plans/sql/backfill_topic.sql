WITH owed AS (
    SELECT row_id, anio, mes, nacionalidad, coalesce(femenino_n, 0) AS femenino,
        coalesce(masculino_n, 0) AS masculino, coalesce(total_n, 0) AS total
    FROM typed_arrivals
    WHERE is_readable
), sent AS (
    SELECT (nullif(anio, ''), nullif(mes, ''), nullif(nacionalidad, ''), femenino, masculino, total) AS report,
        count(DISTINCT (shard_id, msg_offset)) AS n_sent
    FROM json_records
    WHERE is_named_by_text
    GROUP BY ALL
)
SELECT owed.*
FROM owed LEFT JOIN sent ON report IS NOT DISTINCT FROM (anio, mes, nacionalidad, femenino, masculino, total)
QUALIFY row_number() OVER (PARTITION BY anio, mes, nacionalidad, femenino, masculino, total ORDER BY row_id)
    > coalesce(n_sent, 0)
