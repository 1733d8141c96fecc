SELECT a.*, length_s
FROM action_times a JOIN item_info USING (item_id)
WHERE sn IS NOT NULL AND duration IS NOT NULL AND length_s > 0
