WITH unlisted AS (SELECT * FROM latest_deliveries ANTI JOIN item_info USING (item_id))
SELECT * FROM (WITH item_info AS (SELECT * FROM unlisted) SELECT * FROM ({item_words}))
