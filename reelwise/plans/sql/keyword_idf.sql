SELECT
    word,
    (row_number() OVER (ORDER BY occurrences DESC, word) - 1)::INT AS word_index,
    occurrences,
    item_count,
    ln(((SELECT count(*) FROM item_info) + 1) / (item_count + 1)) AS idf
FROM word_statistics
QUALIFY word_index < 10000
