WITH totals AS (
    SELECT
        count(*) AS all_rows,
        count(*) FILTER (sn IS NULL) AS null_user,
        count(*) FILTER (sn = 'unknown') AS unknown_user,
        count(*) FILTER (
            sn <> 'unknown' AND sn NOT IN (SELECT sn FROM user_info WHERE sn IS NOT NULL)
        ) AS unlisted_user,
        count(*) FILTER (i.item_id IS NULL) AS unlisted_item,
        count(*) FILTER (i.item_id IS NOT NULL AND coalesce(length_s, 0) <= 0) AS bad_length,
        count(*) FILTER (duration IS NULL OR duration < 0) AS bad_duration,
        count(*) FILTER (length_s > 0 AND duration > length_s) AS over_length,
        count(*) FILTER (NOT time_valid) AS bad_time,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_action)) AS repeated
    FROM action_times a LEFT JOIN item_info i ON a.item_id = i.item_id
)
SELECT * FROM totals UNPIVOT (action_count FOR check_name IN (COLUMNS(*)))
