WITH reached AS (
    SELECT sn, similar_id AS item_id, count(*) AS source_count, min(distance) AS best_distance
    FROM watched_pairs JOIN similar_items_exact USING (item_id)
    GROUP BY sn, similar_id
)
SELECT * FROM reached ANTI JOIN recall_history USING (sn, item_id)
