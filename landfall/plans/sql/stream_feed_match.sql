SELECT j.shard_id, j.msg_offset, count(t.msg_offset) AS n_twins
FROM (SELECT DISTINCT * FROM json_records) j
LEFT JOIN (SELECT DISTINCT * FROM text_records) t
    ON t.mes = j.mes AND t.nacionalidad = j.nacionalidad AND t.total = j.total
    AND abs(epoch_us(t.sent_at) - epoch_us(j.sent_at)) <= 10 * 60 * 1000000
GROUP BY ALL
