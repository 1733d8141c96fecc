WITH cases AS (SELECT label, probability, round(probability, 9) AS score FROM sparse_lr_scores)
SELECT
    *,
    (SELECT avg(-ln(CASE label WHEN 1 THEN probability ELSE 1 - probability END)) FROM cases)
        AS log_loss
FROM ({area_under_roc})
