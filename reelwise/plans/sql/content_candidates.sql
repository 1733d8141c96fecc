SELECT sn, similar_id AS item_id, count(*) AS source_count, min(distance) AS best_distance
FROM watched_pairs JOIN similar_links USING (item_id)
GROUP BY sn, similar_id
