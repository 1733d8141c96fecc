WITH places AS (
    SELECT
        row_key AS sn,
        arg_max(cell_value, written_at) FILTER (col_family = 'info' AND qualifier = 'province')
            AS province,
        arg_max(cell_value, written_at) FILTER (col_family = 'info' AND qualifier = 'city') AS city
    FROM profile_cells
    GROUP BY row_key
),
lists AS (
    SELECT sn, list(item_id ORDER BY item_id) AS item_ids, list(score ORDER BY item_id) AS scores
    FROM profile_entries
    GROUP BY sn
)
SELECT
    sn,
    coalesce(province, '') AS province,
    coalesce(city, '') AS city,
    coalesce(item_ids, []) AS item_ids,
    coalesce(scores, []) AS scores
FROM places LEFT JOIN lists USING (sn)
