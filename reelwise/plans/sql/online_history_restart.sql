SELECT
    sn,
    count(*) FILTER (NOT is_added) AS stored_items,
    count(*) FILTER (is_added) AS added_items,
    count(*) AS total_items
FROM (SELECT sn, false AS is_added FROM recall_history UNION ALL SELECT sn, true FROM online_recall)
GROUP BY sn
