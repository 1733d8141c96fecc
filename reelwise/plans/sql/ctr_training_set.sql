WITH items AS (
    SELECT
        item_id,
        (SELECT count(*)::INT FROM keyword_idf) AS words,
        list(word_index ORDER BY word_index) FILTER (weight <> 0) AS indices,
        list(weight ORDER BY word_index) FILTER (weight <> 0) AS weights
    FROM item_vectors
    GROUP BY item_id
)
SELECT
    sn,
    item_id,
    duration,
    label,
    words + province_size + city_size + k.vector_size AS vector_size,
    list_concat(
        items.indices,
        [words + province_index, words + province_size + city_index],
        [words + province_size + city_size + i FOR i IN k.indices]
    ) AS indices,
    list_concat(weights, [1::DOUBLE, 1], k.feature_values) AS feature_values
FROM ctr_labels
JOIN items USING (item_id)
JOIN user_region_vectors USING (sn)
JOIN user_keyword_vectors k USING (sn, item_id)
