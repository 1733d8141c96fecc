import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from reelwise.llm import queries
from reelwise.llm.components import connected_components
from reelwise.llm.hamming import find_hamming_edges
from reelwise.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_df,
    numbered,
    generate_text,
    words,
)


def reference_simhash(text, shingle_words=3):
    tokens = words(text)
    num_shingles = max(len(tokens) - shingle_words + 1, bool(tokens))
    shingles = (
        " ".join(tokens[i : i + shingle_words]).encode() for i in range(num_shingles)
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > num_shingles
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_components(fingerprints, radius):
    pairs = combinations(fingerprints, 2)
    edges = ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius)
    return find_connected_components(fingerprints, edges)


def expected_groups(rows, shingle_words=3, radius=3):
    fingerprints = [reference_simhash(text, shingle_words) for _, text, _ in rows]
    roots = brute_force_components(set(fingerprints), radius)
    doc_roots = sorted(
        (row[0], roots[fp]) for row, fp in zip(rows, fingerprints) if row[0] is not None
    )
    min_id_by_root = {root: doc_id for doc_id, root in reversed(doc_roots)}
    return Counter(
        (row[0], f"{fp:016x}", min_id_by_root.get(roots[fp]))
        for row, fp in zip(rows, fingerprints)
    )


def collect_actual_groups(groups):
    return Counter(
        (r.doc_id, f"{r.fingerprint % 2**64:016x}", r.component_id) for r in groups
    )


def test_query_matches_pairwise_comparison(spark, medium, documents):
    actual = collect_multiset(
        queries.simhash_near_dedup(spark, medium),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == expected_groups(documents)


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    groups = near_duplicate_groups(make_df(spark, EDGE_CASE_ROWS)).collect()
    assert collect_actual_groups(groups) == expected_groups(EDGE_CASE_ROWS)
    retained_counts = Counter(row.doc_id for row in groups if row.kept)
    assert retained_counts == {1: 1, 3: 1, 6: 1, 7: 1, 8: 2, None: 1, -9: 1, 10: 1}


def test_custom_shingle_size_and_max_distance(spark):
    rows = numbered(
        [
            f"{generate_text(seed % 4, 150)} {generate_text(seed + 9, 8)}"
            for seed in range(40)
        ]
    )
    groups = near_duplicate_groups(
        make_df(spark, rows), shingle_words=5, max_distance=7
    )
    assert collect_actual_groups(groups.collect()) == expected_groups(rows, 5, 7)


@pytest.mark.parametrize("parts, radius", [(1, 3), (3, 3), (7, 2), (2, 0)])
def test_tile_pruning_preserves_connected_components(spark, parts, radius):
    rng = random.Random(parts)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    signed_fps = {fp - (fp >> 63 << 64) for fp in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in signed_fps], "fingerprint long"
    )
    edges = find_hamming_edges(
        fingerprints_df, radius, tile_size=7, parts=parts
    ).collect()
    assert find_connected_components(signed_fps, edges) == brute_force_components(
        signed_fps, radius
    )


def test_long_chain_and_star_graph_each_form_one_component(spark):
    chain = random.Random(3).sample(range(100, 300), 200)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(400, 700)),
        (5, 5),
        (6, 7),
        (7, 6),
    ]
    roots = connected_components(spark.createDataFrame(edges, "one long, other long"))
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(roots.collect()) == sorted(
        (a, b) for a, b in expected.items() if a != b
    )


def test_deduplication_keeps_first_row_per_group_with_all_columns(spark):
    near_duplicates = [f"{generate_text(1, 2000)} {i % 7}" for i in range(300)]
    docs = make_df(
        spark,
        [
            *numbered([generate_text(2, 50), *near_duplicates]),
            (1, near_duplicates[0], "web"),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_multiset(deduped_df, "doc_id", "kept") == {
        (0, "clash"): 1,
        (1, "clash"): 1,
    }


def test_empty_input(spark):
    assert near_duplicate_groups(make_df(spark, [])).collect() == []
