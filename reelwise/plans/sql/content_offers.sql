SELECT sn, item_id FROM content_candidates EXCEPT SELECT sn, item_id FROM recall_history
