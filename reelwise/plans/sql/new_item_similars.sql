WITH probes AS (SELECT * FROM new_item_vectors)
SELECT * FROM ({close_vector_pairs})
