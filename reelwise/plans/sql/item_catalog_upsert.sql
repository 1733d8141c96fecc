SELECT
    *,
    CASE WHEN item_id IN (SELECT item_id FROM item_info) THEN 'updated' ELSE 'inserted' END
        AS origin
FROM latest_deliveries
UNION ALL BY NAME
SELECT *, 'kept' AS origin FROM item_info ANTI JOIN latest_deliveries USING (item_id)
