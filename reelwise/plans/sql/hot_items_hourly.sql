SELECT date_trunc('hour', sent_at AT TIME ZONE 'UTC') AS hour_start, item_id, count(*) AS hot_count
FROM qualified_watches
GROUP BY hour_start, item_id
