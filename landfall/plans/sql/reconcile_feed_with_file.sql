WITH in_file AS (
    SELECT (anio, mes, nacionalidad) AS cell, count(*) AS n, sum(total_n) AS summed
    FROM typed_arrivals
    GROUP BY ALL
), in_feed AS (
    SELECT (nullif(anio, ''), nullif(mes, ''), nullif(nacionalidad, '')) AS cell, count(*) AS n,
        sum(total) AS summed
    FROM (SELECT DISTINCT * FROM json_records)
    GROUP BY ALL
)
SELECT cell[1] AS anio, cell[2] AS mes, cell[3] AS nacionalidad,
    coalesce(in_file.n, 0) AS file_records, coalesce(in_feed.n, 0) AS feed_records,
    coalesce(in_file.summed, 0)::BIGINT AS file_visitors, coalesce(in_feed.summed, 0)::BIGINT AS feed_visitors,
    CASE WHEN feed_records = 0 THEN 'file_only' WHEN file_records = 0 THEN 'feed_only'
        WHEN file_records = feed_records AND file_visitors = feed_visitors THEN 'equal'
        ELSE 'different' END AS status
FROM in_file FULL JOIN in_feed USING (cell)
