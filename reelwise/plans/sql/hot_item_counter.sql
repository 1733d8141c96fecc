SELECT item_id, count(*) AS hot_count FROM qualified_watches GROUP BY item_id
