SELECT *, row_number() OVER (ORDER BY hot_count DESC, item_id)::INT AS place
FROM hot_item_counter
QUALIFY place <= 100
