WITH refreshed AS (
    WITH item_info AS MATERIALIZED (SELECT * EXCLUDE (origin) FROM item_catalog_upsert),
    item_words AS MATERIALIZED ({item_words}),
    word_statistics AS ({word_statistics}),
    keyword_idf AS MATERIALIZED ({keyword_idf}),
    item_term_weights AS ({item_term_weights}),
    keyword_tfidf AS ({keyword_tfidf}),
    word_cooccurrence AS MATERIALIZED ({word_cooccurrence}),
    textrank_scores AS ({textrank_scores}),
    keyword_textrank AS ({keyword_textrank})
    SELECT * FROM ({item_keywords})
),
compared AS (
    SELECT item_id, earlier.keywords AS old_words, later.keywords AS new_words
    FROM item_keywords earlier FULL JOIN refreshed later USING (item_id)
)
SELECT
    item_id,
    coalesce(new_words, []) AS keywords,
    [w FOR w IN coalesce(new_words, []) IF NOT list_contains(coalesce(old_words, []), w)]
        AS added_keywords,
    [w FOR w IN coalesce(old_words, []) IF NOT list_contains(coalesce(new_words, []), w)]
        AS dropped_keywords,
    CASE
        WHEN old_words IS NULL THEN 'added'
        WHEN new_words IS NULL THEN 'removed'
        WHEN old_words <> new_words THEN 'changed'
        ELSE 'same'
    END AS change
FROM compared
