SELECT sn, item_id, greatest(max(score), 0) AS score, max(acted_at) AS last_time, count(*) AS plays
FROM watch_scores
GROUP BY sn, item_id
