WITH RECURSIVE steps AS (
    SELECT DISTINCT 1 AS t, feature, (feature = ':intercept')::DOUBLE AS weight FROM sample_terms
    UNION ALL
    SELECT
        t + 1,
        feature,
        weight * (1 - 0.01 * 0.1 / sqrt(t))
            - 0.1 / sqrt(t) * sum(1 / (1 + exp(-z)) - label) / (SELECT count(*) FROM sparse_samples)
    FROM (
        SELECT t, feature, weight, label, sum(weight) OVER (PARTITION BY line_no) AS z
        FROM steps JOIN sample_terms USING (feature)
        WHERE t <= 10
    )
    GROUP BY t, feature, weight
)
SELECT feature, weight FROM steps WHERE t = 11
