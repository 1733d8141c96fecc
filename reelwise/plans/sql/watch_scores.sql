SELECT
    sn,
    item_id,
    duration,
    acted_at,
    1 / (ln(greatest(age_days, 1)) + 1) AS decay,
    CASE WHEN duration > length_s THEN 0 ELSE duration / length_s * 10 * decay END AS score
FROM scorable_actions
