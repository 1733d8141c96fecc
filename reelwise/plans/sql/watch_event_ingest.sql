SELECT shard, msg_offset, sent_at, f[1] AS sn, f[2]::BIGINT AS item_id, f[3]::BIGINT AS duration
FROM (SELECT *, string_split(payload, ',') AS f FROM watch_messages)
WHERE f[1] <> ''
    AND regexp_full_match(f[2], '[0-9]{1,18}')
    AND regexp_full_match(f[3], '-?[0-9]{1,18}')
