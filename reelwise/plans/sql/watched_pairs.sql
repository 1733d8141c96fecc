SELECT DISTINCT sn, item_id
FROM scorable_actions
WHERE sn <> 'unknown' AND duration < length_s AND duration / length_s > 0.1
