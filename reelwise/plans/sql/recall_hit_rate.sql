WITH judged AS (
    SELECT unnest(strategies) AS strategy, EXISTS (
        SELECT * FROM qualified_watches w
        WHERE w.sn = p.sn AND w.item_id = p.item_id AND sent_at > last_recalled_at
    ) AS is_hit
    FROM recall_pool p
)
SELECT
    strategy,
    count(*) AS candidates,
    count(*) FILTER (is_hit) AS hits,
    hits / candidates AS hit_rate
FROM judged
GROUP BY strategy
