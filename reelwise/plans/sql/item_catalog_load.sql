SELECT
    line_no,
    f[1]::BIGINT AS item_id,
    f[2] AS create_date,
    f[3] AS air_date,
    replace(f[4], '"', '''') AS title,
    replace(f[5], '"', '') AS item_name,
    replace(array_to_string(f[6:-9], ','), '"', '') AS description,
    replace(f[-8], '"', '''') AS keywords,
    replace(f[-7], '"', '''') AS focus,
    CASE WHEN regexp_full_match(f[-6], '-?[0-9]{1,18}') THEN f[-6]::BIGINT END AS length_s,
    replace(f[-5], '"', '''') AS content_model,
    f[-4] AS area,
    f[-3] AS lang,
    f[-2] AS quality,
    f[-1] AS is_3d
FROM (SELECT line_no, string_split(line_text, ',') AS f FROM text_lines WHERE feed = 'catalog')
WHERE len(f) >= 14 AND regexp_full_match(f[1], '[0-9]{1,18}')
