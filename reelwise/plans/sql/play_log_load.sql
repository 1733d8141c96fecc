WITH fields AS (
    SELECT line_no, string_split(line_text, ',') AS f FROM text_lines WHERE feed = 'play_log'
),
timed AS (SELECT *, try_strptime(f[5], '%Y-%m-%d %H:%M:%S') AS acted_at FROM fields)
SELECT
    line_no,
    f[1] AS sn,
    f[2]::BIGINT AS item_id,
    f[4]::BIGINT AS duration,
    acted_at,
    acted_at::DATE AS action_day
FROM timed
WHERE len(f) >= 7
    AND f[1] <> ''
    AND regexp_full_match(f[2], '[0-9]{1,18}')
    AND regexp_full_match(f[4], '-?[0-9]{1,18}')
    AND strftime(acted_at, '%Y-%m-%d %H:%M:%S') = f[5]
    AND year(acted_at) > 0
