-- Every row of "probes" against every listed item; dot products spare the hopeless pairs.
WITH a AS (SELECT item_id, sum(weight * weight) AS mass FROM probes GROUP BY item_id),
b AS (SELECT item_id AS similar_id, sum(weight * weight) AS mass FROM item_vectors GROUP BY ALL),
dots AS (
    SELECT p.item_id, v.item_id AS similar_id, sum(p.weight * v.weight) AS dot
    FROM probes p JOIN item_vectors v USING (word_index)
    GROUP BY ALL
),
hopeful AS MATERIALIZED (
    SELECT item_id, similar_id
    FROM dots JOIN a USING (item_id) JOIN b USING (similar_id)
    WHERE a.mass + b.mass - 2 * dot < 4.01
    UNION
    SELECT item_id, similar_id FROM a JOIN b ON a.mass < 4.01 - b.mass
),
signed AS (
    SELECT item_id, similar_id, word_index, weight FROM hopeful JOIN probes USING (item_id)
    UNION ALL
    SELECT h.item_id, similar_id, word_index, -weight
    FROM hopeful h JOIN item_vectors v ON v.item_id = similar_id
),
gaps AS (
    SELECT item_id, similar_id, sum(weight) AS gap
    FROM signed
    GROUP BY item_id, similar_id, word_index
)
SELECT item_id, similar_id, sqrt(sum(gap * gap)) AS distance
FROM gaps
WHERE item_id <> similar_id
GROUP BY item_id, similar_id
HAVING distance < 2
