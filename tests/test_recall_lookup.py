from datetime import UTC, datetime, timedelta

from reelwise.functions.times import DEFAULT_AS_OF
from reelwise.operators import recall as operators
from reelwise.sources.inputs import CELL_SCHEMA
from tests.support import to_sorted_tuples


def test_user_lists_are_complete_and_sorted_and_retention_skips_history(spark):
    expired_ts = DEFAULT_AS_OF - timedelta(days=operators.RETENTION_DAYS)
    retained_ts = expired_ts + timedelta(seconds=1)
    cells = [
        ("u:1", "history", "item", "10|9|x||9", datetime(2020, 1, 1, tzinfo=UTC)),
        ("u:1", "history", "item", "100|2|30|4|5", retained_ts),
        ("u:1", "als", "item", "7", expired_ts),
        ("u:1", "als", "item", "30|4", retained_ts),
        ("u:1", "online", "item", "4", retained_ts),
        ("other", "content", "item", "1", retained_ts),
    ]
    users_df = spark.createDataFrame([("u:1",), ("U:1",)], "sn string")
    cells = spark.createDataFrame(cells, CELL_SCHEMA)
    assert to_sorted_tuples(
        operators.collect_user_lists(users_df, cells, DEFAULT_AS_OF, heavy_rows=3)
    ) == [
        ("U:1", [], [], [], []),
        ("u:1", [2, 4, 5, 9, 10, 30, 100], [4, 30], [], [4]),
    ]
