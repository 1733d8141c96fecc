SELECT sn, item_id, duration, length_s, (duration / length_s > 0.1)::INT AS label
FROM scorable_actions
