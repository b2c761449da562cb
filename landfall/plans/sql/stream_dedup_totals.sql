SELECT nacionalidad, count(*) AS n_messages, sum(total)::BIGINT AS total_visitantes
FROM (SELECT DISTINCT shard_id, msg_offset, nacionalidad, total FROM json_records)
GROUP BY ALL
