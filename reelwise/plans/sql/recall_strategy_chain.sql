SELECT sn, item_id, 'content' AS strategy FROM content_offers
UNION ALL
SELECT * FROM online_recall ANTI JOIN content_offers USING (sn, item_id)
