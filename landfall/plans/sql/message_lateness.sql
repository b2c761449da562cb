WITH messages AS (
    SELECT topic, shard_id, msg_offset, count(*) AS n_deliveries,
        max(epoch_us(sent_at)) OVER (PARTITION BY topic, shard_id ORDER BY msg_offset) - epoch_us(sent_at)
            AS lateness
    FROM message_texts
    GROUP BY topic, shard_id, msg_offset, sent_at
)
SELECT topic, shard_id, count(*) AS n_messages, sum(n_deliveries - 1)::BIGINT AS n_redelivered,
    max(msg_offset) - min(msg_offset) + 1 - count(*) AS n_missing,
    count(*) FILTER (lateness > 10 * 60 * 1000000) AS n_late, max(lateness) // 1000 AS max_lateness_ms
FROM messages
GROUP BY ALL
