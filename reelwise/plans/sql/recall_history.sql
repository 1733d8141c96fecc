SELECT sn, item_id, min(written_at) AS first_offered_at, max(written_at) AS last_offered_at
FROM recall_list_items
WHERE col_family = 'history'
GROUP BY sn, item_id
