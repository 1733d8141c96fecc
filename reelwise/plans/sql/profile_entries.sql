WITH newest AS (
    SELECT row_key AS sn, qualifier[8:]::BIGINT AS item_id, cell_value
    FROM profile_cells
    WHERE col_family = 'label' AND regexp_full_match(qualifier, 'itemID:[0-9]{1,18}')
    QUALIFY row_number() OVER (
        PARTITION BY sn, item_id ORDER BY written_at DESC, cell_value DESC
    ) = 1
),
parts AS (
    SELECT sn, item_id, regexp_extract(
        cell_value, '(?s)^keyWord:(.*)\|score:(.*)$', ['listed', 'written']
    ) AS part
    FROM newest
)
SELECT
    sn,
    item_id,
    list_sort(list_distinct([k FOR k IN string_split(part.listed, chr(9)) IF k <> ''])) AS keywords,
    try_cast(part.written AS DOUBLE) + 0.0 AS score
FROM parts
WHERE regexp_full_match(part.written, '-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?') AND isfinite(score)
