SELECT
    * EXCLUDE (parsed),
    coalesce(strftime(parsed, '%Y-%m-%d %H:%M:%S') = action_time AND year(parsed) > 0, false)
        AS time_valid,
    CASE WHEN time_valid THEN parsed ELSE TIMESTAMP '1970-01-01' END AS acted_at,
    date_diff('second', acted_at, TIMESTAMP '2024-02-01') // 86400 AS age_days
FROM (SELECT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS parsed FROM user_action)
