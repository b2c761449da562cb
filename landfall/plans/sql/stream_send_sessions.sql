WITH pauses AS (
    SELECT shard_id, epoch_us(sent_at) AS sent, coalesce(octet_length(payload), 0) AS size,
        epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (PARTITION BY shard_id ORDER BY sent_at) AS pause
    FROM text_messages
), runs AS (
    SELECT *, count(*) FILTER (pause > 30 * 60 * 1000000) OVER (PARTITION BY shard_id ORDER BY sent) AS run
    FROM pauses
)
SELECT shard_id, make_timestamp(min(sent)) AS first_sent, make_timestamp(max(sent)) AS last_sent,
    count(*) AS n_messages, sum(size)::BIGINT AS n_bytes
FROM runs
GROUP BY shard_id, run
