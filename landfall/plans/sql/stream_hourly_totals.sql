SELECT date_trunc('hour', make_timestamp(epoch_us(sent_at))) AS hour_start, nacionalidad,
    count(*) AS n_messages, sum(total)::BIGINT AS total_visitantes
FROM json_records
GROUP BY ALL
