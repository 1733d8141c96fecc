SELECT
    item_id,
    similar_id,
    coalesce(fresh.distance, kept.distance) AS distance,
    CASE
        WHEN fresh.distance IS NULL THEN 'kept'
        WHEN kept.written_at IS NULL THEN 'inserted'
        ELSE 'updated'
    END AS origin
FROM similar_links kept FULL JOIN similar_items_exact fresh USING (item_id, similar_id)
