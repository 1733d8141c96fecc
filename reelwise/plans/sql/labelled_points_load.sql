WITH tokens AS (
    SELECT line_no, regexp_split_to_array(trim(line_text, ' '), ' +') AS t
    FROM text_lines
    WHERE feed = 'points' AND regexp_full_match(
        trim(line_text, ' '),
        '-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?'
        || '( +[0-9]{1,9}:-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?)*'
    )
),
points AS (
    SELECT
        line_no,
        try_cast(t[1] AS DOUBLE) AS label,
        [try_cast(split_part(pair, ':', 1) AS INT) - 1 FOR pair IN t[2:]] AS indices,
        [try_cast(split_part(pair, ':', 2) AS DOUBLE) FOR pair IN t[2:]] AS feature_values
    FROM tokens
)
SELECT
    line_no,
    label,
    coalesce(max(indices[-1]) OVER () + 1, 0) AS vector_size,
    indices,
    feature_values
FROM points
WHERE isfinite(label)
    AND len([x FOR x IN feature_values IF isfinite(x)]) = len(indices)
    AND coalesce(indices[1], 0) >= 0
    AND indices = list_sort(list_distinct(indices))
