WITH item_words AS (SELECT * FROM new_item_words),
item_term_weights AS ({item_term_weights})
{keyword_tfidf}
