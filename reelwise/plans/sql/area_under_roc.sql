-- The rank-sum form over "cases", with tied scores sharing their mean rank.
SELECT
    count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives,
    (sum(mean_rank) FILTER (label = 1) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT label, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM cases
    WINDOW by_score AS (ORDER BY score)
)
