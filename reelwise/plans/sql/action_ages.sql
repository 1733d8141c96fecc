SELECT sn, item_id, action_time, time_valid, acted_at, age_days FROM action_times
