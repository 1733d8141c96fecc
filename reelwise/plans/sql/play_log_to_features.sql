WITH all_plays AS MATERIALIZED (
    SELECT sn, item_id, duration, action_time, false AS is_logged FROM user_action
    UNION ALL
    SELECT sn, item_id, duration, strftime(acted_at, '%Y-%m-%d %H:%M:%S'), true FROM play_log_load
),
kept_entries AS MATERIALIZED (SELECT * FROM profile_entries),
kept_addresses AS MATERIALIZED (SELECT sn, province, city FROM profile_rows)
SELECT * FROM (
    WITH user_action AS (SELECT * FROM all_plays),
    action_times AS (
        SELECT * REPLACE (
            date_diff('second', acted_at, TIMESTAMP '2024-02-04') // 86400 AS age_days
        )
        FROM ({action_times})
    ),
    scorable_actions AS MATERIALIZED ({scorable_actions}),
    watch_scores AS ({watch_scores}),
    user_item_scores AS ({user_item_scores}),
    fresh AS MATERIALIZED ({user_profile}),
    profile_entries AS MATERIALIZED (
        SELECT sn, item_id, keywords, score FROM fresh
        UNION ALL
        SELECT * FROM kept_entries ANTI JOIN fresh USING (sn, item_id)
    ),
    profile_rows AS MATERIALIZED (
        SELECT DISTINCT sn, province, city FROM fresh
        UNION ALL
        SELECT * FROM kept_addresses ANTI JOIN fresh USING (sn)
    ),
    feature_index AS MATERIALIZED ({feature_index}),
    user_region_vectors AS ({user_region_vectors}),
    user_keyword_vectors AS ({user_keyword_vectors}),
    ctr_labels AS ({ctr_labels}),
    vectors AS (
        SELECT DISTINCT sn, item_id, vector_size, indices, feature_values FROM ({ctr_training_set})
    ),
    counts AS (
        SELECT sn, item_id, count(*) AS plays, count(*) FILTER (is_logged) AS new_plays
        FROM scorable_actions
        GROUP BY sn, item_id
    )
    SELECT * FROM counts JOIN vectors USING (sn, item_id)
)
