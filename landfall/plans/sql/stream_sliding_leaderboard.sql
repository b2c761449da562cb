WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOURS, make_timestamp(epoch_us(sent_at)))
        - to_hours(unnest([0, 6, 12, 18])) AS window_start, nacionalidad, total
    FROM json_records
    WHERE total IS NOT NULL AND nacionalidad <> ''
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY sum(total) DESC, nacionalidad)::INT AS place,
    nacionalidad, sum(total)::BIGINT AS total_visitantes
FROM windowed
GROUP BY window_start, nacionalidad
QUALIFY place <= 20
