WITH item_words AS (SELECT * FROM new_item_words),
keyword_tfidf AS (SELECT * FROM new_item_keywords),
word_cooccurrence AS ({word_cooccurrence}),
textrank_scores AS ({textrank_scores}),
keyword_textrank AS ({keyword_textrank}),
item_keywords AS ({item_keywords})
SELECT * FROM ({item_vectors})
