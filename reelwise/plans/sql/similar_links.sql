SELECT
    row_key::BIGINT AS item_id,
    qualifier::BIGINT AS similar_id,
    CASE
        WHEN regexp_full_match(cell_value, '-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?')
            AND isfinite(try_cast(cell_value AS DOUBLE))
        THEN cell_value::DOUBLE
    END AS distance,
    written_at
FROM similar_cells
WHERE col_family = 'similar'
    AND regexp_full_match(row_key, '[0-9]{1,18}')
    AND regexp_full_match(qualifier, '[0-9]{1,18}')
QUALIFY row_number() OVER (
    PARTITION BY item_id, similar_id ORDER BY written_at DESC, cell_value DESC
) = 1
