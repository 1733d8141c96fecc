WITH tokens AS (
    SELECT item_id, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM item_words
),
reach AS (SELECT item_id, word, pos + unnest([1, 2, 3, 4]) AS pos FROM tokens)
SELECT DISTINCT item_id, least(a.word, b.word) AS word_a, greatest(a.word, b.word) AS word_b
FROM reach a JOIN tokens b USING (item_id, pos)
WHERE a.word <> b.word
