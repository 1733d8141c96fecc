SELECT row_key AS sn, piece::BIGINT AS item_id, col_family, written_at
FROM (SELECT *, unnest(string_split(cell_value, '|')) AS piece FROM recall_cells)
WHERE regexp_full_match(piece, '[0-9]{1,18}')
