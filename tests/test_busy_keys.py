"""End-to-end job tests on synthetic tables with a hot key that triggers skew handling."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, split

from reelwise.cli import JOBS
from reelwise.operators.groups import SKEW_THRESHOLD_ROWS, MAX_FAN_OUT
from reelwise.operators.recall import explode_item_lists
from reelwise.sources.workspace import Workspace
from tests.odd_tables import NEW, EDGE_CASE_TABLES, OLD
from tests.support import to_sorted_tuples, write_input


@pytest.fixture(scope="module")
def busy(tmp_path_factory) -> str:
    rng = random.Random(11)
    ids = rng.sample(range(1_000, 10**6), SKEW_THRESHOLD_ROWS + 2_000)
    skewed_rows = {
        "user_action": [
            (
                "u1",
                rng.randrange(300),
                50,
                f"2024-01-05 10:{n % 60:02d}:{n // 60 % 60:02d}",
            )
            for n in ids
        ],
        "profile_cells": [
            ("u1", "label", f"itemID:{n}", f"keyWord:{n}|score:1", OLD) for n in ids
        ],
        "similar_cells": [("4", "similar", str(n), "1", OLD) for n in ids],
        "recall_cells": [("u1", "history", "item", "|".join(map(str, ids[::90])), NEW)],
        "app_downloads": [("d1", f"a{n}", None, None) for n in ids[: 3 * MAX_FAN_OUT]],
    }
    data_dir = tmp_path_factory.mktemp("busy")
    for name, rows in EDGE_CASE_TABLES.items():
        write_input(data_dir, name, rows + skewed_rows.get(name, []))
    return str(data_dir)


def test_oversized_recommendation_lists_are_fully_stored_in_bounded_cells(
    spark, busy, tmp_path
):
    ws = Workspace(spark, busy, tmp_path)
    recommendations_df = JOBS["online_recall"](spark, busy, tmp_path).drop("strategy")
    cells_df = ws.cells("recall_cells").read().exceptAll(ws.read("recall_cells"))
    assert to_sorted_tuples(cells_df.select("qualifier").distinct()) == [("item",)]
    stored_df = explode_item_lists(cells_df, ["online"]).select(
        *recommendations_df.columns
    )
    assert (
        stored_df.exceptAll(recommendations_df).isEmpty()
        and recommendations_df.exceptAll(stored_df).isEmpty()
    )
    assert to_sorted_tuples(cells_df.agg(F.max(size(split("cell_value", "[|]"))))) == [
        (SKEW_THRESHOLD_ROWS,)
    ]
