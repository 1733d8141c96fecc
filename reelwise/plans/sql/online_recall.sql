SELECT *, 'online' AS strategy
FROM (
    SELECT sn, similar_id AS item_id FROM qualified_watches JOIN similar_links USING (item_id)
    EXCEPT
    SELECT sn, item_id FROM recall_history
)
