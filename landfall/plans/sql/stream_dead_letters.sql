SELECT DISTINCT shard_id, msg_offset,
    CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN try(decode(payload)) IS NULL THEN 'bad_encoding'
        WHEN NOT is_object THEN 'bad_json'
        WHEN coalesce(nacionalidad, '') = '' THEN 'no_nationality'
        WHEN coalesce(total, -1) < 0 THEN 'bad_total'
        ELSE 'accepted' END AS outcome,
    octet_length(payload)::INT AS n_bytes
FROM json_records
