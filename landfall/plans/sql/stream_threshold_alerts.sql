WITH hours AS (
    SELECT nacionalidad, date_trunc('hour', make_timestamp(epoch_us(sent_at))) AS crossed_hour,
        sum(total) AS visitors
    FROM json_records
    WHERE total >= 0 AND nacionalidad <> ''
    GROUP BY ALL
), summed AS (
    SELECT nacionalidad, crossed_hour,
        sum(visitors) OVER (PARTITION BY nacionalidad ORDER BY crossed_hour)::BIGINT AS visitors_then,
        sum(visitors) OVER (PARTITION BY nacionalidad)::BIGINT AS visitors_now
    FROM hours
)
SELECT * FROM summed
WHERE visitors_then > 50000
QUALIFY row_number() OVER (PARTITION BY nacionalidad ORDER BY crossed_hour) = 1
