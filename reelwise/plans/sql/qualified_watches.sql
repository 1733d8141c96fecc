SELECT shard, msg_offset, sent_at, sn, item_id, duration / length_s * 10 AS score
FROM watch_event_ingest JOIN item_info USING (item_id)
WHERE length_s > 0 AND duration / length_s > 0.5
