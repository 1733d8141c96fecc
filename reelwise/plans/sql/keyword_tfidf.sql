SELECT
    item_id,
    word,
    tfidf,
    row_number() OVER (PARTITION BY item_id ORDER BY round(tfidf, 6) DESC, word_index DESC)::INT
        AS place
FROM item_term_weights
QUALIFY place <= 20
