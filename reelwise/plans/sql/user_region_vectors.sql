SELECT
    sn,
    p.value_index AS province_index,
    (SELECT count(*)::INT FROM feature_index WHERE dictionary = 'province') AS province_size,
    c.value_index AS city_index,
    (SELECT count(*)::INT FROM feature_index WHERE dictionary = 'city') AS city_size
FROM profile_rows
JOIN feature_index p ON p.dictionary = 'province' AND p.feature_value = province
JOIN feature_index c ON c.dictionary = 'city' AND c.feature_value = city
