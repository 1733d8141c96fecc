"""Tests for batch job writes to the similarity, profile and recall stores."""

import shutil
from collections import Counter

import pytest

from reelwise.operators.profiles import read_entries
from reelwise.operators.recall import build_list_cells, explode_item_lists
from reelwise.plans import profiles, recall
from reelwise.sources.workspace import Workspace
from tests.odd_tables import NEW
from tests.support import (
    read_added_items,
    assert_same_rows,
    run_reference_sql,
    to_sorted_tuples,
)


def test_malformed_profile_cells_are_quarantined(spark, odd, tmp_path):
    profiles.profile_entries(spark, odd, tmp_path)
    rejected = to_sorted_tuples(
        Workspace(spark, odd, tmp_path).quarantine("profile_cells").read()
    )
    assert [(row[0], row[2], row[-1]) for row in rejected] == [
        ("u1", "itemID:2", "bad_value"),
        ("u2", "city", "bad_qualifier"),
        ("u2", "itemID:2", "bad_value"),
        ("u2", "itemID:3", "bad_value"),
        ("u2", "itemID:4", "bad_value"),
        ("u2", "itemID:x", "bad_qualifier"),
        ("u9", "itemID:", "bad_qualifier"),
    ]


def test_user_indices_are_unique_and_contiguous(spark, odd):
    rows = to_sorted_tuples(profiles.user_index(spark, odd))
    entry_counts = Counter(run_reference_sql(odd, "profile_entries")["sn"].to_pylist())
    assert {sn: count for sn, _, count in rows} == entry_counts
    assert sorted(index for _, index, _ in rows) == list(range(len(entry_counts)))


def test_content_recall_recommends_each_item_once(spark, odd, tmp_path):
    ws = Workspace(spark, odd, tmp_path)
    recall.content_recall(spark, odd, tmp_path)
    assert recall.content_recall(spark, odd, tmp_path).isEmpty()
    expected = to_sorted_tuples(run_reference_sql(odd, "content_offers"))
    assert (
        read_added_items(ws, "content") == read_added_items(ws, "history") == expected
    )


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_als_recall_returns_top_ranked_items_not_in_history(
    request, spark, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    ws = Workspace(spark, data_dir, tmp_path)
    rows = to_sorted_tuples(recall.als_recall(spark, data_dir, tmp_path))
    history = {
        row[:2]
        for row in to_sorted_tuples(run_reference_sql(data_dir, "recall_history"))
    }
    pairs = [row[:2] for row in rows]
    assert read_added_items(ws, "als") == read_added_items(ws, "history") == pairs
    assert history.isdisjoint(pairs)

    users, items, _, _ = zip(
        *to_sorted_tuples(run_reference_sql(data_dir, "profile_entries"))
    )
    max_rank = min(len(set(items)), 10)
    for sn in set(users):
        ranks, predictions = zip(*sorted(row[2:] for row in rows if row[0] == sn))
        assert len(set(ranks)) == len(ranks) and set(ranks) <= set(
            range(1, max_rank + 1)
        )
        assert len(ranks) >= max_rank - sum(user == sn for user, _ in history)
        assert list(predictions) == sorted(predictions, reverse=True)
    rerun_rows = to_sorted_tuples(recall.als_recall(spark, data_dir, tmp_path))
    assert set(pairs).isdisjoint(row[:2] for row in rerun_rows)


def test_history_repair_is_append_only(spark, odd, tmp_path):
    ws = Workspace(spark, odd, tmp_path)
    missing_pairs = [
        row[:2]
        for row in to_sorted_tuples(recall.recall_history_repair(spark, odd, tmp_path))
    ]
    assert recall.recall_history_repair(spark, odd, tmp_path).isEmpty()
    assert read_added_items(ws, "history") == missing_pairs
    assert ws.read("recall_cells").exceptAll(ws.cells("recall_cells").read()).isEmpty()


def test_retention_purge_is_idempotent(spark, odd, tmp_path):
    store = Workspace(spark, odd, tmp_path).cells("recall_cells")
    for _ in range(2):
        recall.recall_retention(spark, odd, tmp_path)
        assert_same_rows(store.read(), run_reference_sql(odd, "recall_retention"))


def test_oversized_list_is_split_across_cell_versions(spark, empty, tmp_path):
    recommendations = [("busy", item_id) for item_id in (10, 9, 8, 200, 1)] + [
        ("quiet", 4)
    ]
    recommendations_df = spark.createDataFrame(
        recommendations, "sn string, item_id bigint"
    )
    store = Workspace(spark, empty, tmp_path).cells("recall_cells")
    cells_df = store.add_versions(
        build_list_cells(recommendations_df, ["als"], max_items=2), NEW
    )
    assert to_sorted_tuples(cells_df.drop("written_at")) == [
        ("busy", "als", "item", "1|8"),
        ("busy", "als", "item", "200"),
        ("busy", "als", "item", "9|10"),
        ("quiet", "als", "item", "4"),
    ]
    assert cells_df.drop("cell_value").distinct().count() == 4
    assert to_sorted_tuples(
        explode_item_lists(store.read(), ["als"]).select("sn", "item_id")
    ) == sorted(recommendations)
