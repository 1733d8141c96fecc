WITH plays AS (
    SELECT DISTINCT sn, acted_at, item_id
    FROM action_times
    WHERE time_valid AND sn <> 'unknown' AND item_id IS NOT NULL
),
edges AS (
    SELECT
        item_id AS sender,
        lead(item_id) OVER (PARTITION BY sn ORDER BY acted_at, item_id) AS receiver
    FROM plays
    QUALIFY sender <> receiver
)
SELECT * FROM ({ranks_over_edges})
