import math
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest

from reelwise.llm import queries
from reelwise.llm.mixing import mix_documents, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_df,
    numbered,
    generate_text,
    words,
)

WEIGHTS_SCHEMA = "source string, weight double"
SKEWED_ROWS = [
    (n, generate_text(n, 1 + n % 97), "hot" if n % 4 else f"s{n % 28}")
    for n in range(2000)
]


def compute_redistributed_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), cycle([5, 2, 1])))
    capped = {}
    while True:
        remaining = sizes.total() - sum(capped.values())
        targets = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = {
            name: 3 * sizes[name] for name in targets if targets[name] > 3 * sizes[name]
        }
        if not over_cap:
            return sizes, capped | targets
        capped |= over_cap
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }


def group_by_source(plan):
    groups = defaultdict(list)
    for row in plan.collect():
        groups[row.source].append(row)
    return groups


def assert_meets_targets(plan, rows):
    assert collect_multiset(plan, "doc_id", "size") == Counter(
        (i, len(words(text))) for i, text, _ in rows
    )
    sizes, targets = compute_redistributed_targets(rows)
    for source, group in group_by_source(plan).items():
        assert {row.source_size for row in group} == {sizes[source]}
        assert [row.target for row in group] == pytest.approx(
            [targets[source]] * len(group)
        )
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            targets[source], rel=2e-6
        )
        sampled_size = sum(row.copies * row.size for row in group)
        assert (
            abs(sampled_size - targets[source])
            <= max(row.size for row in group) / 2 + 0.01
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in group
        )


def test_query_meets_source_targets(spark, medium, documents):
    plan = queries.source_mixing(spark, medium)
    assert_meets_targets(plan, documents)
    assert plan.filter("taken != size * copies").isEmpty()


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, numbered([None, ""]), []], ids=["odd", "no words", "none"]
)
def test_plan_meets_targets_for_edge_cases(spark, rows):
    docs = make_df(spark, rows)
    assert_meets_targets(plan_mix(docs, queries.source_weights(docs)), rows)


def test_rates_are_exponential_in_size_and_plan_is_deterministic(spark):
    weights = queries.source_weights(make_df(spark, SKEWED_ROWS))
    plan = plan_mix(make_df(spark, SKEWED_ROWS), weights)
    assert_meets_targets(plan, SKEWED_ROWS)
    for group in group_by_source(plan).values():
        multipliers = [
            math.log(row.rate) / row.size for row in group if 0.001 < row.rate < 3
        ]
        assert np.ptp(multipliers or [0]) < 1e-6
    rerun_plan = plan_mix(make_df(spark, SKEWED_ROWS[::-1]).repartition(5), weights)
    assert collect_multiset(rerun_plan, "doc_id", "copies") == collect_multiset(
        plan, "doc_id", "copies"
    )


def test_zero_length_tilt_samples_uniformly_and_skips_unweighted_sources(spark):
    weights = spark.createDataFrame(
        [("hot", 1.0), ("s0", None), ("absent", 9.0)], WEIGHTS_SCHEMA
    )
    groups = group_by_source(
        plan_mix(make_df(spark, SKEWED_ROWS), weights, budget=0.3, length_tilt=0)
    )
    hot_rows = groups.pop("hot")
    assert [row.rate for row in hot_rows] == pytest.approx(
        [0.4] * len(hot_rows), abs=0.01
    )
    assert np.mean([row.size for row in hot_rows if row.copies]) == pytest.approx(
        49, abs=4
    )
    assert not any(row.copies for group in groups.values() for row in group)


@pytest.mark.parametrize("broadcast_rows", [10**6, -1], ids=["broadcast", "shuffled"])
def test_mixed_row_counts_match_plan(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("reelwise.llm.rows.BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr("reelwise.llm.rows.LOT_ROWS", 2)
    docs = make_df(spark, [*EDGE_CASE_ROWS[:14] * 7, *SKEWED_ROWS[:50]])
    weights = queries.source_weights(docs)
    expected = Counter()
    for row in plan_mix(docs, weights).collect():
        expected[row.doc_id, row.source, "clash"] += row.copies
    mixed_df = mix_documents(docs, weights)
    assert (
        mixed_df.dtypes == docs.dtypes
        and collect_multiset(mixed_df, "doc_id", "source", "copies") == expected
    )
