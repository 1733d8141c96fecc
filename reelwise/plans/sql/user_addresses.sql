SELECT *
FROM (SELECT sn, coalesce(province, '') AS province, coalesce(city, '') AS city FROM user_info)
WHERE sn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sn ORDER BY province DESC, city DESC) = 1
