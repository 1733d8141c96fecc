"""Tests that jobs sharing an output directory never mix stale and fresh tables."""

import shutil

import pytest

from reelwise.plans import ingest, keywords
from reelwise.sources.workspace import Workspace
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import to_sorted_tuples, write_input


def test_source_change_rebuilds_downstream_stages_with_saved_settings(
    spark, odd, tmp_path
):
    data_dir = shutil.copytree(odd, tmp_path / "data")
    out_dir = tmp_path / "out"
    vocabulary = Workspace(spark, data_dir, out_dir).table("keyword_idf")

    def get_items_with_keywords():
        return {
            row[0]
            for row in to_sorted_tuples(
                keywords.item_keywords(spark, data_dir, out_dir)
            )
        }

    keywords.keyword_idf(spark, data_dir, out_dir, vocabulary_size=50)
    assert 1 in get_items_with_keywords() and vocabulary.current().number == 1
    write_input(data_dir, "item_info", EDGE_CASE_TABLES["item_info"][1:])
    assert 1 not in get_items_with_keywords() and vocabulary.current().number == 2
    ingest.item_catalog_upsert(spark, data_dir, out_dir)
    assert get_items_with_keywords() and vocabulary.current().number == 3
    assert vocabulary.read().count() == 50
