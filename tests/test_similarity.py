import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import broadcast, col, struct

from reelwise.functions.vectors import may_be_within_radius, index_bitmasks
from reelwise.operators.pagerank import page_rank
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def points():
    """Generate unrelated, near-duplicate, duplicate, low-norm and zero vectors.

    Also includes a pair whose distance is exactly the search radius.
    """
    rng = np.random.default_rng(5)

    def make_sparse_vectors(count, density, scale):
        return rng.normal(0, scale, (count, 24)) * (rng.random((count, 24)) < density)

    unrelated = make_sparse_vectors(120, 0.4, 2.0)
    near_duplicates = unrelated[rng.integers(0, 3, 120)] + make_sparse_vectors(
        120, 0.12, 0.9
    )
    boundary_points = np.zeros((3, 24))
    boundary_points[:, 5], boundary_points[:, 9] = 1e7, [0.0, 2.0, 1.999999]
    groups = [
        unrelated,
        near_duplicates,
        unrelated[[0] * 40],
        make_sparse_vectors(60, 0.1, 0.9),
        boundary_points,
    ]
    return np.vstack([*groups, np.zeros((2, 24))])


def make_vectors_df(spark, points, ids):
    indices = {i: np.flatnonzero(points[i]).tolist() for i in ids}
    rows = [(i, indices[i], points[i, indices[i]].tolist()) for i in ids]
    schema = "item_id bigint, indices array<int>, feature_values array<double>"
    return spark.createDataFrame(rows, schema)


def brute_force_pairs(points, radius=2.0):
    distances = np.linalg.norm(points[:, None] - points[None], axis=2)
    close_pairs = np.argwhere(distances < radius).tolist()
    return {(a, b): distances[a, b] for a, b in close_pairs if a != b}


def collect_distances_by_pair(pairs_df):
    rows = to_sorted_tuples(pairs_df)
    distances = {(a, b): distance for a, b, distance in rows}
    assert len(distances) == len(rows)
    return distances


def test_bitmask_filter_prunes_unrelated_pairs_without_false_negatives(spark, points):
    bitmasks = index_bitmasks(struct("indices", "feature_values"), 2.0)
    bitmasks_df = make_vectors_df(spark, points, range(len(points))).select(
        "item_id", bitmasks
    )
    pairs_df = bitmasks_df.toDF("a", "of_a").crossJoin(
        broadcast(bitmasks_df.toDF("b", "of_b"))
    )
    candidate_pairs = set(
        to_sorted_tuples(
            pairs_df.filter(may_be_within_radius(col("of_a"), col("of_b"))).select(
                "a", "b"
            )
        )
    )
    assert candidate_pairs >= set(brute_force_pairs(points))
    assert sum(a < 120 and b < 120 for a, b in candidate_pairs) < 0.1 * 120**2


@pytest.mark.parametrize("max_broadcast", [100, 0], ids=["broadcast", "shuffled"])
@pytest.mark.parametrize("iterations", [0, 1, 2, 12])
def test_page_rank_with_duplicate_edges_sources_and_sinks(
    spark, iterations, max_broadcast
):
    edges = [(1, 2), (1, 2), (1, 3), (2, 1), (3, 3), (3, 4), (5, 6), (6, 7), (7, 1)]
    out_degree = Counter(source for source, _ in edges)
    ranks = dict.fromkeys(out_degree, 1.0)
    for _ in range(iterations):
        contributions = Counter()
        for source, target in edges:
            if source in ranks:
                contributions[target] += ranks[source] / out_degree[source]
        ranks = {node: 0.15 + 0.85 * total for node, total in contributions.items()}
    edges_df = spark.createDataFrame(edges, "source bigint, target bigint")
    assert dict(
        to_sorted_tuples(page_rank(edges_df, iterations, max_broadcast))
    ) == pytest.approx(ranks)
