WITH devices AS (
    SELECT
        device_id,
        list_distinct(flatten(list(string_split(coalesce(app_list, ''), ',')))) AS apps,
        max(device_name) AS device_name,
        max(pay_ability) AS pay_ability
    FROM app_downloads
    GROUP BY device_id
)
SELECT
    v.*,
    list_concat(
        ['User.Item*Item,' || app || '*' || app_id FOR app IN apps IF app <> ''],
        ['User.phone*Item,' || device_name || '*' || app_id],
        ['User.pay*Item.price,' || pay_ability || '*' || price]
    ) AS crosses
FROM app_views v LEFT JOIN devices USING (device_id)
WHERE label IN ('1', '-1') AND app_id IS NOT NULL
