SELECT
    line_no,
    (f[1] = '1')::INT AS label,
    list_sort(list_distinct(
        [nullif(split_part(piece, ':', 1), '') FOR piece IN string_split(f[2], ';')]
    )) AS features
FROM (SELECT line_no, string_split(line_text, chr(9)) AS f FROM text_lines WHERE feed = 'samples')
WHERE f[1] IN ('1', '-1') AND len(features) > 0
