SELECT anio, mes, nacionalidad, total, make_timestamp(epoch_us(sent_at)) AS sent_at, shard_id, msg_offset
FROM json_records m
WHERE total IS NOT NULL AND anio <> '' AND mes <> '' AND nacionalidad <> ''
QUALIFY row_number() OVER (
    PARTITION BY anio, mes, nacionalidad ORDER BY m.sent_at DESC, shard_id DESC, msg_offset DESC) = 1
