SELECT
    sn,
    item_id,
    list_sort(list(DISTINCT col_family)) AS strategies,
    max(written_at) AS last_recalled_at
FROM recall_list_items
WHERE col_family IN ('als', 'content', 'online')
    AND written_at > TIMESTAMPTZ '2024-01-02 00:00:00+00'
GROUP BY sn, item_id
