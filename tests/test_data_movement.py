"""Tests for the data that jobs shuffle and the resulting partition sizes."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    input_file_name,
    lit,
    regexp_extract,
    spark_partition_id,
    when,
)

from reelwise.functions.times import DEFAULT_AS_OF
from reelwise.operators import groups, keywords, plays, recall
from reelwise.sources.inputs import CELL_SCHEMA
from reelwise.sources.keyed import KeyedTable, PairTable
from reelwise.sources.scratch import materialize
from reelwise.sources.workspace import Workspace
from tests.support import assert_same_rows, settings, to_sorted_tuples


@pytest.fixture
def shuffled_columns(spark, capsys):
    """Return a helper listing each shuffle's columns in a query plan, with auto-broadcast off."""

    def get_shuffled_columns(df):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            df.select("*").explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]

    return get_shuffled_columns


def max_partition_rows(df) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_rows_are_colocated_by_key_unless_skewed(spark):
    key = when(col("id") % 2 == 1, col("id") % 100)
    df = spark.range(40_000).withColumn("key", key)
    partitioned_df = groups.colocate_by_key(df, "key", "id", heavy_rows=1_000)
    partitions_per_key = (
        partitioned_df.select("key", spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    partitions_per_key = dict(partitions_per_key.collect())
    assert partitions_per_key.pop(None) == groups.num_partitions_for_wide_rows(
        spark, 40_000
    ) and set(partitions_per_key.values()) == {1}


def test_colocated_join_matches_left_join(spark):
    rows = [
        (1, "a", [1]),
        (1, "a", [1]),
        (1, "b", None),
        (None, "a", []),
        (2, None, [2]),
    ]
    rows = spark.createDataFrame(rows, "item bigint, sn string, vector array<int>")
    counts = [(1, "a", 5), (None, "a", 6), (2, None, 7), (3, "c", None)]
    counts = spark.createDataFrame(counts, "item bigint, sn string, plays bigint")
    joined_df = groups.join_colocated(rows, counts, "item", "sn")
    assert_same_rows(joined_df, rows.join(counts, ["item", "sn"], "left"))


@pytest.mark.parametrize("written_as", [PairTable, KeyedTable])
def test_pair_table_supports_lookup_and_upsert_in_either_layout(
    spark, tmp_path, written_as
):
    schema = "row_key string, item_id bigint, value int"
    rows = [(f"u:{user}:{item}", item, 0) for user in range(9) for item in (-1, 2, 30)]
    written_as(spark, str(tmp_path)).replace(spark.createDataFrame(rows, schema))
    table = PairTable(spark, str(tmp_path))
    table.upsert(spark.createDataFrame([("u:3:2", 2, 7)], schema))
    keys_df = spark.createDataFrame(
        [("u:3:2",), ("u:4:-1",), ("u:x",), (None,)], "key string"
    )
    assert to_sorted_tuples(table.look_up(keys_df)) == [
        ("u:3:2", 2, 7),
        ("u:4:-1", -1, 0),
    ]
    bucket = regexp_extract(input_file_name(), "bucket=([0-9]+)", 1)
    item_bucket_count = table.read().select("item_id", bucket).distinct().count()
    assert table.read().count() == len(rows) and (item_bucket_count == 3) == (
        written_as is PairTable
    )


@pytest.mark.parametrize(
    "ids", [[1, 2, 3, None], [1, 2, 1, 1]], ids=["unique", "repeated"]
)
def test_tfidf_keywords_shuffles_only_for_duplicate_item_ids(
    spark, shuffled_columns, ids
):
    texts = [
        (i, [f"w{k * k % (17 + n)}" for k in range(40)]) for n, i in enumerate(ids)
    ]
    words_df = spark.createDataFrame(
        texts, "item_id bigint, words array<string>"
    ).coalesce(2)
    vocabulary_df = spark.createDataFrame(keywords.fit_vocabulary(words_df).toArrow())
    order = [F.round("tfidf", keywords.RANKING_DECIMALS).desc(), desc("word_index")]
    expected_df = groups.top_per_key(
        keywords.term_weights(words_df, vocabulary_df), "item_id", order, 3
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual_df = keywords.tfidf_keywords(words_df, vocabulary_df, top=3)
        assert_same_rows(actual_df, expected_df.select(*actual_df.columns))
    assert len(shuffled_columns(actual_df)) == (len(set(ids)) < len(ids))


def test_weight_quantization_matches_spark_half_up_rounding(spark):
    weights = np.array(
        [
            float(f"{integer_part}.{n:06d}5")
            for integer_part in (0, 731)
            for n in range(300)
        ]
    )
    df = spark.createDataFrame(
        [(weight,) for weight in weights.tolist()], "weight double"
    )
    rounded = df.select(F.round("weight", keywords.RANKING_DECIMALS)).collect()
    assert keywords._quantize_weights(weights).tolist() == [
        round(value * 1e6) for (value,) in rounded
    ]


def test_play_aggregation_keeps_each_unskewed_item_in_one_partition(spark, monkeypatch):
    monkeypatch.setattr(groups, "JOINED_ROWS_PER_TASK", 5_000)
    row_id = col("id")
    item_id = when(row_id % 2 == 0, 0).otherwise(row_id % 2_000).alias("item_id")
    actions_df = spark.range(120_000).select(
        row_id.cast("string").alias("sn"),
        item_id,
        row_id.alias("duration"),
        lit("").alias("action_time"),
    )
    items_df = spark.range(2_000).select(
        row_id.alias("item_id"), lit(100).alias("length_s")
    )
    scores_df = plays.aggregate_best_scores(actions_df, items_df, DEFAULT_AS_OF)
    item_partition_counts = (
        scores_df.groupBy("item_id", spark_partition_id().alias("task"))
        .count()
        .collect()
    )
    unskewed_partition_ids = [row.task for row in item_partition_counts if row.item_id]
    assert sum(row["count"] for row in item_partition_counts) == 120_000
    assert (
        len(unskewed_partition_ids) == 1_000 and len(set(unskewed_partition_ids)) == 24
    )


@pytest.mark.parametrize("follow", [recall.linked_items, recall.follow_links])
def test_history_anti_join_bounds_partition_size(spark, monkeypatch, follow):
    monkeypatch.setattr(recall, "JOINED_ROWS_PER_TASK", 1_000)
    watched_df = spark.range(3_000).selectExpr("string(id) sn", "id % 300 item_id")
    links_df = spark.range(3_000).selectExpr(
        "id % 300 item_id", "id similar_id", "1D distance"
    )
    history_df = spark.createDataFrame(
        [("0", "history", "item", "0|300|300|7", None)], CELL_SCHEMA
    )
    recommendations_df = recall.exclude_previously_recommended(
        follow(watched_df, recall.prepare_links(links_df)), history_df
    )
    assert (
        recommendations_df.count() == 29_998
        and max_partition_rows(recommendations_df) < 1_500
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize(
    "users, versions", [(300, 300), (3_000, 30)], ids=["history", "offers"]
)
def test_history_anti_join_derives_partition_count_from_larger_side(
    spark, monkeypatch, capsys, broadcast_limit, users, versions
):
    monkeypatch.setattr(recall, "JOINED_ROWS_PER_TASK", 1_000)
    watched_df = spark.range(users).selectExpr("string(id) sn", "id % 300 item_id")
    links_df = spark.range(3_000).selectExpr("id % 300 item_id", "id similar_id")
    item_lists = (
        "|".join(map(str, range(100 * n, 100 * (n + 1)))) for n in range(versions)
    )
    cells = [("0", "history", "item", ids, None) for ids in item_lists]
    history_df = spark.createDataFrame(cells, CELL_SCHEMA)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        candidates_df = recall.linked_items(watched_df, recall.prepare_links(links_df))
        recommendations_df = recall.exclude_previously_recommended(
            candidates_df, materialize(history_df)
        )
        partition_sizes = recommendations_df.rdd.glom().map(len).collect()
        recommendations_df.explain()
    assert not re.search("Broadcast.*LeftAnti", capsys.readouterr().out)
    assert (
        sum(partition_sizes) == 10 * (users - 1)
        and len(partition_sizes) == 30
        and min(partition_sizes) > 0
    )


@pytest.mark.parametrize("task_rows", [2, 1_000], ids=["divided", "whole"])
def test_excludes_only_parseable_ids_in_same_users_history(
    spark, monkeypatch, task_rows
):
    monkeypatch.setattr(recall, "JOINED_ROWS_PER_TASK", task_rows)
    # The malformed lists are synthetic test data.
    cells = [
        ("a", "history", "item", "1|1|x|| 2|003", None),
        ("a", "history", "item", None, None),
        ("a", "content", "item", "4", None),
        (None, "history", "item", "1", None),
    ]
    expected = [
        ("a", 2, 0),
        ("a", 4, 1),
        ("a", 4, 1),
        ("a", None, 2),
        ("b", 1, 3),
        (None, 1, 4),
    ]
    schema = "sn string, item_id bigint, place int"
    candidates_df = spark.createDataFrame([*expected, ("a", 1, 5), ("a", 3, 6)], schema)
    recommendations_df = recall.exclude_previously_recommended(
        candidates_df, spark.createDataFrame(cells, CELL_SCHEMA)
    )
    assert_same_rows(recommendations_df, spark.createDataFrame(expected, schema))


def test_large_put_bounds_partition_size(spark, empty, monkeypatch):
    monkeypatch.setattr(groups, "WIDE_ROWS_PER_TASK", 4_000)
    qualifier = "string(if(id < 60000, 0, id % 500)) qualifier"
    cells_df = spark.range(80_000).selectExpr(
        "string(id) row_key", "'label' col_family", qualifier, "'same' cell_value"
    )
    store = Workspace(spark, empty).cells("profile_cells")
    store.put(cells_df)
    rows_per_file = dict(
        store.read().groupBy(input_file_name()).count().collect()
    ).values()
    assert sum(rows_per_file) == 80_000 and max(rows_per_file) < 6_000
