WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT *, row_number() OVER () AS node
    FROM (SELECT DISTINCT item_id, unnest(words) AS word FROM item_words)
),
pairs AS (
    SELECT unnest([a.node, b.node]) AS sender, unnest([b.node, a.node]) AS receiver
    FROM word_cooccurrence c
    JOIN nodes a ON a.item_id = c.item_id AND a.word = c.word_a
    JOIN nodes b ON b.item_id = c.item_id AND b.word = c.word_b
),
-- The link from a word to itself has no degree and only hands on its previous score.
links AS MATERIALIZED (
    SELECT sender, receiver, count(*) OVER (PARTITION BY sender) AS degree FROM pairs
    UNION ALL
    SELECT node, node, NULL FROM nodes
),
steps AS (
    SELECT item_id, node, 0::DOUBLE AS score, 0 AS rounds, true AS moving FROM nodes
    UNION ALL
    SELECT
        item_id, receiver, updated, rounds + 1,
        max(abs(updated - previous)) OVER (PARTITION BY item_id) > 0.001 AND rounds + 1 < 200
    FROM (
        SELECT
            item_id, receiver, rounds,
            0.15 + 0.85 * coalesce(sum(score / degree), 0) AS updated,
            max(score) FILTER (degree IS NULL) AS previous
        FROM steps JOIN links ON node = sender
        WHERE moving
        GROUP BY item_id, receiver, rounds
    )
)
SELECT item_id, word, score, rounds FROM steps JOIN nodes USING (item_id, node) WHERE NOT moving
