import math
from collections import Counter
from pathlib import Path

import pytest

from reelwise.operators.feeds import parse_labelled_points
from reelwise.operators.sampling import sample_rows
from reelwise.plans import downloads, ingest
from reelwise.sources.deliveries import read_delivered_lines
from reelwise.sources.tables import Table
from reelwise.sources.workspace import Workspace
from tests.odd_tables import FEEDS, EDGE_CASE_TABLES
from tests.support import read_exported_lines, settings, to_sorted_tuples, write_input


@pytest.mark.parametrize(
    "job, feed, reasons",
    [
        (ingest.item_catalog_load, "catalog", {"too_few_fields": 2, "bad_item_id": 2}),
        (
            ingest.play_log_load,
            "play_log",
            {
                "too_few_fields": 4,
                "empty_sn": 1,
                "bad_item_id": 1,
                "bad_duration": 1,
                "bad_time": 10,
            },
        ),
        (
            ingest.labelled_points_load,
            "points",
            {"bad_label": 3, "bad_index": 5, "bad_value": 3, "unordered_indices": 2},
        ),
        (
            downloads.sparse_samples,
            "samples",
            {"no_tab": 2, "bad_label": 4, "no_features": 2},
        ),
    ],
)
def test_load_is_idempotent_for_accepted_and_rejected_rows(
    spark, odd, tmp_path, job, feed, reasons
):
    assert to_sorted_tuples(job(spark, odd, tmp_path)) == to_sorted_tuples(
        job(spark, odd, tmp_path)
    )
    rejected = to_sorted_tuples(Workspace(spark, odd, tmp_path).quarantine(feed).read())
    assert Counter(reason for _, _, reason in rejected) == reasons
    assert all(line in FEEDS[feed] for _, line, _ in rejected)


def test_plays_are_partitioned_by_utc_date(spark, odd, tmp_path):
    expected_partitions = {
        f"action_day={row[-1]}"
        for row in to_sorted_tuples(ingest.play_log_load(spark, odd, tmp_path))
    }
    assert {
        path.name for path in tmp_path.glob("logged_actions/write=*/action_day=*")
    } == expected_partitions


def test_catalog_upsert_is_idempotent(spark, odd, tmp_path):
    initial_rows = to_sorted_tuples(
        ingest.item_catalog_upsert(spark, odd, tmp_path).drop("origin")
    )
    rerun_df = ingest.item_catalog_upsert(spark, odd, tmp_path)
    assert (
        to_sorted_tuples(rerun_df.drop("origin"))
        == initial_rows
        == to_sorted_tuples(Workspace(spark, odd, tmp_path).items())
    )


def test_masked_lines_keep_only_non_sensitive_fields(spark, odd, tmp_path):
    rows = to_sorted_tuples(ingest.play_log_remap(spark, odd, tmp_path))
    lines = [line.split(",") for line in FEEDS["play_log"] if "," in line]
    catalog_ids = {item[0] for item in EDGE_CASE_TABLES["item_info"]}
    for (_, item_id, retained_fields, masked_line), fields in zip(
        rows, lines, strict=True
    ):
        passthrough_fields = fields[3:6] + fields[7:]
        assert item_id in catalog_ids
        assert retained_fields == ",".join([fields[0], *passthrough_fields])
        assert masked_line == ",".join([fields[0], str(item_id), *passthrough_fields])


def test_masking_samples_item_ids_uniformly_and_deterministically(
    spark, medium, tmp_path
):
    ws = Workspace(spark, medium, tmp_path)
    rows = to_sorted_tuples(ingest.play_log_remap(spark, medium, tmp_path))
    assert rows == to_sorted_tuples(ingest.play_log_remap(spark, medium, tmp_path))
    assert read_exported_lines(ws, "disguised_play_log") == sorted(
        row[3] for row in rows
    )
    ids = [item_id for (item_id,) in to_sorted_tuples(ws.items().select("item_id"))]
    cdf_deviations = [
        sum(row[1] <= bound for row in rows) / len(rows) - position / len(ids)
        for position, bound in enumerate(ids, 1)
    ]
    assert max(cdf_deviations) - min(cdf_deviations) <= 3 / math.sqrt(len(rows))


def test_sampling_depends_only_on_row_content(spark, small, odd):
    actions_df = Workspace(spark, small).read("user_action")
    sample = to_sorted_tuples(ingest.action_sample(spark, small))
    assert len(sample) == 1_000 and Counter(sample) <= Counter(
        to_sorted_tuples(actions_df)
    )
    assert sample == to_sorted_tuples(
        sample_rows(actions_df.repartition(5, "duration"), 1_000, seed=0)
    )
    assert Counter(to_sorted_tuples(ingest.action_sample(spark, odd))) == Counter(
        EDGE_CASE_TABLES["user_action"]
    )


def test_train_test_ratio_holds_within_groups(spark, medium):
    items_df = Workspace(spark, medium).items().select("item_id", "content_model")
    rows = to_sorted_tuples(items_df.join(ingest.item_split(spark, medium), "item_id"))
    assert len(rows) == items_df.count() and {row[2] for row in rows} == {
        "train",
        "test",
    }
    rows_by_model = [
        [row for row in rows if row[1] == model] for model in {row[1] for row in rows}
    ]
    for group in [rows, rows[: len(rows) // 2], rows[len(rows) // 2 :], *rows_by_model]:
        train_fraction = sum(row[2] == "train" for row in group) / len(group)
        assert abs(train_fraction - 0.7) <= 2 / math.sqrt(len(group))


def test_split_assignment_is_stable_when_catalog_changes(spark, odd, tmp_path):
    write_input(tmp_path, "item_info", EDGE_CASE_TABLES["item_info"][::-2])
    full_split = to_sorted_tuples(ingest.item_split(spark, odd))
    assert len(full_split) == len(EDGE_CASE_TABLES["item_info"])
    assert set(to_sorted_tuples(ingest.item_split(spark, tmp_path))) < set(full_split)


def write_lines(path: Path, lines: list[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def test_line_numbers_follow_input_order_across_file_splits(spark, tmp_path):
    lines = [f"line {(i * 37) % 500}" for i in range(500)]
    write_lines(tmp_path / "feed" / "day1.txt", lines[:100])
    write_lines(tmp_path / "feed" / "day2.txt", lines[100:])
    ledger = Table(spark, str(tmp_path / "ledger"))
    for split_bytes, lines_per_chunk in [("700", 30), ("1m", 1000)]:
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            lines_df = read_delivered_lines(
                spark, str(tmp_path / "feed"), ledger, lines_per_chunk
            )
        assert to_sorted_tuples(lines_df) == list(enumerate(lines))


def test_every_delivered_line_is_loaded_exactly_once(spark, tmp_path):
    def write_and_load(day: str, filename: str, users: str) -> str:
        plays = [f"{sn},1,name,60,2024-02-01 10:00:00,home,s" for sn in users]
        write_lines(
            tmp_path / day / "feeds" / "play_log" / filename,
            [f"cut {users[0]}", *plays],
        )
        loaded = to_sorted_tuples(
            ingest.play_log_load(spark, tmp_path / day, tmp_path / "out")
        )
        assert len({row[0] for row in loaded}) == len(loaded)
        return "".join(row[1] for row in loaded)

    assert write_and_load("monday", "plays.txt", "aab") == "aab"
    assert write_and_load("tuesday", "plays.txt", "cab") == "aabcab"
    assert write_and_load("tuesday", "late.txt", "d") == "aabcabd"
    assert write_and_load("wednesday", "plays.txt", "aabe") == "aabcabde"
    rejected_df = (
        Workspace(spark, tmp_path, tmp_path / "out").quarantine("play_log").read()
    )
    assert [row[1] for row in to_sorted_tuples(rejected_df)] == [
        "cut a",
        "cut c",
        "cut d",
    ]


def test_libsvm_parsing_matches_mllib(spark, tmp_path):
    path = tmp_path / "feeds" / "points" / "points.txt"
    write_lines(path, ["# comment", "1 1:2 2:3.5 4:-1e2", "", "2  3:1", "3"])
    expected = [
        (
            row.label,
            row.features.size,
            list(row.features.indices),
            list(row.features.values),
        )
        for row in spark.read.format("libsvm").load(str(path)).collect()
    ]
    assert [
        row[1:]
        for row in to_sorted_tuples(ingest.labelled_points_load(spark, tmp_path))
    ] == expected


def test_long_line_is_parsed_without_truncation(spark):
    line = "1 " + " ".join(f"{i}:0.5" for i in range(1, 50_001))
    lines_df = spark.createDataFrame([(1, line)], "line_no bigint, line_text string")
    assert parse_labelled_points(lines_df).accepted.first().indices == list(
        range(50_000)
    )
