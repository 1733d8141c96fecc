SELECT
    *,
    row_number() OVER (PARTITION BY sn ORDER BY round(interest, 6) DESC, keyword)::INT AS place
FROM (
    SELECT sn, keyword, sum(score) AS interest, count(*) AS item_count
    FROM (SELECT sn, unnest(keywords) AS keyword, score FROM profile_entries)
    GROUP BY sn, keyword
)
WHERE interest > 0
QUALIFY place <= 10
