WITH RECURSIVE links AS MATERIALIZED (
    SELECT sender, receiver, count(*) OVER (PARTITION BY sender) AS degree FROM edges
),
steps AS (
    SELECT DISTINCT 0 AS step, sender AS item_id, 1::DOUBLE AS page_rank FROM links
    UNION ALL
    SELECT step + 1, receiver, 0.15 + 0.85 * sum(page_rank / degree)
    FROM steps JOIN links ON item_id = sender
    WHERE step < 10
    GROUP BY step, receiver
)
SELECT item_id, page_rank FROM steps WHERE step = 10
