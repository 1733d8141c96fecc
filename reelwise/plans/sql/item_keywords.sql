SELECT item_id, list_sort(list_distinct(list(a.word) || list(b.word))) AS keywords
FROM keyword_tfidf a JOIN keyword_textrank b USING (item_id)
GROUP BY item_id
