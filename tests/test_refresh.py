"""Tests for incremental, repeated and interrupted loads."""

import uuid
from unittest.mock import patch

import pytest

from reelwise.operators.keywords import diff_keywords
from reelwise.plans import ingest, keywords
from reelwise.sources.workspace import DATABASE_SETTING
from tests.support import to_sorted_tuples

PUBLISHED_TABLES = [stage.name for stage in keywords.STAGES]


class InjectedFailure(Exception):
    pass


def inject_failure_after(module, name):
    original_fn = getattr(module, name)

    def call_then_fail(*args):
        original_fn(*args)
        raise InjectedFailure

    return patch.object(module, name, call_then_fail)


def write_delivery(delivery_dir, **files):
    delivery_dir.mkdir()
    for name, lines in files.items():
        (delivery_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(delivery_dir)


@pytest.fixture
def database(spark):
    name = f"published_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    spark.conf.set(DATABASE_SETTING, name)
    yield name
    spark.conf.unset(DATABASE_SETTING)


def test_diff_keywords_classifies_all_four_change_types(spark):
    schema = "item_id bigint, keywords array<string>"
    before_df = spark.createDataFrame(
        [(1, ["a"]), (2, ["a", "b", "c"]), (3, ["c"])], schema
    )
    after_df = spark.createDataFrame(
        [(1, ["a"]), (2, ["b", "d", "e"]), (4, ["f"])], schema
    )
    assert to_sorted_tuples(diff_keywords(before_df, after_df)) == [
        (1, ["a"], [], [], "same"),
        (2, ["b", "d", "e"], ["d", "e"], ["a", "c"], "changed"),
        (3, [], [], ["c"], "removed"),
        (4, ["f"], ["f"], [], "added"),
    ]


def test_feed_rejects_switch_to_source_with_different_line_numbering(
    spark, odd, tmp_path
):
    delivery_dir = write_delivery(
        tmp_path / "late", a=["u1,1,name,30,2024-02-02 12:00:00,home,s1"]
    )
    ingest.play_log_load(spark, odd, tmp_path / "out")
    with pytest.raises(ValueError, match="from text_lines, not from raw files"):
        ingest.play_log_load(spark, odd, tmp_path / "out", delivery=delivery_dir)
