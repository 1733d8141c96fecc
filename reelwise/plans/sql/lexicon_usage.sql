WITH terms AS (
    SELECT lower(trim(entry, ' ')) AS term FROM lexicon WHERE kind = 'term'
    EXCEPT
    SELECT lower(trim(entry, ' ')) FROM lexicon WHERE kind = 'stop'
)
SELECT term, coalesce(occurrences, 0) AS occurrences, coalesce(item_count, 0) AS item_count
FROM terms LEFT JOIN word_statistics ON word = term
WHERE term <> ''
