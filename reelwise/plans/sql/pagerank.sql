WITH edges AS (SELECT item_id AS sender, similar_id AS receiver FROM similar_links)
SELECT * FROM ({ranks_over_edges})
