SELECT item_id, word, word_index, count(*) AS term_count, count(*) * idf AS tfidf
FROM (SELECT item_id, unnest(words) AS word FROM item_words) JOIN keyword_idf USING (word)
GROUP BY item_id, word, word_index, idf
