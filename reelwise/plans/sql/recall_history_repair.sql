SELECT sn, item_id, col_family AS strategy, written_at AS offered_at
FROM recall_list_items ANTI JOIN recall_history USING (sn, item_id)
WHERE col_family IN ('als', 'content', 'online')
QUALIFY row_number() OVER (PARTITION BY sn, item_id ORDER BY written_at, col_family) = 1
