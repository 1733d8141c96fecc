SELECT
    sn,
    item_id,
    coalesce(fresh.keywords, kept.keywords) AS keywords,
    coalesce(fresh.score, kept.score) AS score,
    CASE
        WHEN fresh.score IS NULL THEN 'kept'
        WHEN kept.score IS NULL THEN 'inserted'
        ELSE 'updated'
    END AS origin
FROM profile_entries kept FULL JOIN user_profile fresh USING (sn, item_id)
