WITH offered AS (
    SELECT sn, list(item_id ORDER BY item_id) AS history FROM recall_history GROUP BY sn
),
pooled AS (
    SELECT
        sn,
        list(item_id ORDER BY item_id) FILTER (list_contains(strategies, 'als')) AS als,
        list(item_id ORDER BY item_id) FILTER (list_contains(strategies, 'content')) AS content,
        list(item_id ORDER BY item_id) FILTER (list_contains(strategies, 'online')) AS online
    FROM recall_pool
    GROUP BY sn
)
SELECT
    sn,
    coalesce(history, []) AS history_items,
    coalesce(als, []) AS als_items,
    coalesce(content, []) AS content_items,
    coalesce(online, []) AS online_items
FROM (SELECT DISTINCT sn FROM watch_event_ingest)
LEFT JOIN offered USING (sn)
LEFT JOIN pooled USING (sn)
