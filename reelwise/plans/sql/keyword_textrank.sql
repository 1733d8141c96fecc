SELECT
    item_id,
    word,
    score * coalesce(idf, 1) AS weight,
    row_number() OVER (PARTITION BY item_id ORDER BY round(weight, 6) DESC, word)::INT AS place
FROM textrank_scores LEFT JOIN keyword_idf USING (word)
QUALIFY place <= 10 AND count(*) OVER (PARTITION BY item_id) > 10
