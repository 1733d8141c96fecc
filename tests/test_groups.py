import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from reelwise.operators import groups
from tests.support import settings, to_sorted_tuples

VALUES = {
    "busy": random.Random(1).sample(range(10_000), 300),
    "": random.Random(2).sample(range(10_000), 41),
    "quiet": [7, -3, 5],
    "single": [0],
}
# Two keys exceed the lower skew threshold; none exceeds the higher one.
LIMITS = [40, 1_000]


@pytest.fixture
def rows(spark):
    data = [(key, value) for key, values in VALUES.items() for value in values]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.createDataFrame(data, "key string, value bigint")


def test_rows_are_numbered_across_partitions(rows):
    numbered_df = groups.number_rows(rows, ["key", "value"], "n")
    assert len(numbered_df.inputFiles()) > 1
    assert [n for _, _, n in to_sorted_tuples(numbered_df)] == list(range(rows.count()))


def test_splits_out_only_skewed_keys(rows):
    unskewed_df, skewed_df = groups.split_skewed_keys(rows, "key", 40)
    assert to_sorted_tuples(skewed_df.select("key").distinct()) == [("",), ("busy",)]
    assert unskewed_df.count() == 4
    assert groups.split_skewed_keys(rows, "key", 300)[1] is None


@pytest.mark.parametrize("limit", LIMITS)
def test_rows_are_numbered_per_key(rows, limit):
    expected = [
        (key, value, rank)
        for key, values in VALUES.items()
        for rank, value in enumerate(sorted(values, reverse=True), 1)
    ]
    assert to_sorted_tuples(
        groups.number_rows_per_key(rows, "key", [desc("value")], limit)
    ) == sorted(expected)


@pytest.mark.parametrize("limit", LIMITS)
def test_consecutive_values_are_paired_within_each_key(rows, limit):
    expected = [pair for values in VALUES.values() for pair in pairwise(sorted(values))]
    pairs_df = groups.pair_consecutive_values(rows, "key", ["value"], "value", limit)
    assert to_sorted_tuples(pairs_df) == sorted(expected)


@pytest.mark.parametrize("limit", LIMITS)
def test_sorted_lists_are_complete_and_chunks_are_bounded(rows, limit):
    expected = sorted((key, sorted(values)) for key, values in VALUES.items())
    assert (
        to_sorted_tuples(groups.collect_sorted_lists(rows, "key", "value", limit))
        == expected
    )
    chunks = to_sorted_tuples(groups.collect_sorted_chunks(rows, "key", "value", limit))
    assert max(len(values) for _, _, values in chunks) == min(limit, 300)


@pytest.mark.parametrize("width, max_broadcast", [(40, 0), (40, 1_000), (1_000, 1_000)])
def test_fan_out_join_matches_inner_join(spark, rows, width, max_broadcast):
    left_rows = [
        (key, row_id)
        for key in ["busy", "quiet", "absent", None]
        for row_id in (1, 1, 2)
    ]
    left_df = spark.createDataFrame(left_rows, "key string, visitor int")
    joined_df = groups.FanOutJoin(rows, "key", "value", width, max_broadcast).join(
        left_df
    )
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(left_df.join(rows, "key"))


def test_join_spreads_skewed_key_with_low_fan_out_across_partitions(spark):
    row_id = col("id")
    key = when(row_id < 5, 0).when(row_id < 50, 1).otherwise(row_id).alias("key")
    right_df = spark.range(200).select(key, row_id.alias("value"))
    key = when(row_id % 2 == 0, 0).when(row_id % 7 > 0, row_id % 250).alias("key")
    left_df = spark.range(8_000).select(key, row_id.alias("visitor"))
    joined_df = groups.FanOutJoin(right_df, "key", "value", width=10).join_evenly(
        left_df, 1_000
    )
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        left_df.join(right_df, "key")
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1_500
    )
