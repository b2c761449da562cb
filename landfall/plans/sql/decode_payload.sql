SELECT shard_id, msg_offset, body AS text FROM message_texts WHERE topic = 'text'
