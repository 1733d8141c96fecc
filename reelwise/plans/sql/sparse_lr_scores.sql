SELECT
    line_no,
    label,
    1 / (1 + exp(-sum(weight))) AS probability,
    (probability > 0.5)::INT AS prediction
FROM sample_terms JOIN sparse_lr_weights USING (feature)
GROUP BY line_no, label
