WITH cases AS (SELECT label, score FROM ctr_labels JOIN profile_entries USING (sn, item_id))
{area_under_roc}
