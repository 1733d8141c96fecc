SELECT word, count(*) AS occurrences, count(DISTINCT item_id) AS item_count
FROM (SELECT item_id, unnest(words) AS word FROM item_words)
GROUP BY word
