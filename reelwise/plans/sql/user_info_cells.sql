SELECT sn AS row_key, 'info' AS col_family, 'province' AS qualifier, province AS cell_value
FROM user_addresses
UNION ALL
SELECT sn, 'info', 'city', city FROM user_addresses
