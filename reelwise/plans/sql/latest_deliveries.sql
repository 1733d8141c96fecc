SELECT * EXCLUDE (line_no)
FROM item_catalog_load
QUALIFY line_no = max(line_no) OVER (PARTITION BY item_id)
