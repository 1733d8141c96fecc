WITH positions AS (
    SELECT sn, item_id, list(value_index ORDER BY value_index) AS indices, list(score) AS scores
    FROM (SELECT sn, item_id, score, unnest(keywords) AS keyword FROM profile_entries)
    JOIN feature_index ON dictionary = 'kw' AND feature_value = keyword
    WHERE score <> 0
    GROUP BY sn, item_id
)
SELECT
    sn,
    item_id,
    (SELECT count(*)::INT FROM feature_index WHERE dictionary = 'kw') AS vector_size,
    coalesce(indices, []) AS indices,
    coalesce(scores, []) AS feature_values
FROM profile_entries LEFT JOIN positions USING (sn, item_id)
