WITH months AS (
    SELECT nacionalidad, month_no, sum(visitors)::BIGINT AS summed FROM monthly_sums GROUP BY ALL
), profiles AS (
    SELECT nacionalidad, [coalesce(sums[number], 0) FOR number IN range(1, 13)] AS m
    FROM (SELECT nacionalidad, map(list(month_no), list(summed)) AS sums FROM months GROUP BY ALL)
)
SELECT nacionalidad, m[1] AS enero, m[2] AS febrero, m[3] AS marzo, m[4] AS abril, m[5] AS mayo,
    m[6] AS junio, m[7] AS julio, m[8] AS agosto, m[9] AS septiembre, m[10] AS octubre,
    m[11] AS noviembre, m[12] AS diciembre, list_position(m, list_max(m)) AS peak_month,
    list_max(m) / nullif(list_avg(m), 0) AS peak_index
FROM profiles
