WITH factors AS (
    SELECT word, list_avg(embedding::DOUBLE[]) AS factor
    FROM word_model
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT item_id, word_index, word, coalesce(tfidf, 1) * coalesce(factor, 1) AS weight
FROM (SELECT item_id, unnest(keywords) AS word FROM item_keywords)
JOIN keyword_idf USING (word)
LEFT JOIN keyword_tfidf USING (item_id, word)
LEFT JOIN factors USING (word)
