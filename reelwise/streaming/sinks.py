"""Sink tables that streams update incrementally."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from reelwise.operators.plays import merge_best_scores
from reelwise.sources.tables import Table
from reelwise.sources.workspace import Workspace
from reelwise.streaming.messages import add_up_hot
from reelwise.streaming.runner import run_stream

# Small files are compacted into one write after this many batches.
BATCHES_PER_FOLD = 100


def _sum_columns(counts: DataFrame) -> DataFrame:
    return counts.agg(*(zeroifnull(F.sum(name)).alias(name) for name in counts.columns))


_MESSAGE_SCHEMA = "shard bigint, msg_offset bigint, sent_at timestamp"
_REJECTED_SCHEMA = f"{_MESSAGE_SCHEMA}, payload string, reason string"
_USER_ITEM_SCHEMA = "sn string, item_id bigint"

# Each table's schema and, for aggregate tables, the function that merges partial aggregates.
INCREMENTAL_TABLES = {
    "watch_events": (f"{_MESSAGE_SCHEMA}, {_USER_ITEM_SCHEMA}, duration bigint", None),
    "quarantine/watch_events": (_REJECTED_SCHEMA, None),
    "qualified_watches": (
        f"{_MESSAGE_SCHEMA}, {_USER_ITEM_SCHEMA}, score double",
        None,
    ),
    "unmatched_watches": ("unlisted_item bigint, bad_length bigint", _sum_columns),
    "hot_items": ("item_id bigint, hot_count bigint", add_up_hot),
    "hot_items_hourly": (
        "hour_start timestamp, item_id bigint, hot_count bigint",
        add_up_hot,
    ),
    "user_item_scores": (
        f"{_USER_ITEM_SCHEMA}, score double, last_time timestamp, plays bigint",
        merge_best_scores,
    ),
    "online_plays": (f"{_USER_ITEM_SCHEMA}, hot_count bigint", add_up_hot),
    "online_hot_items": ("item_id bigint, hot_count bigint", add_up_hot),
    "online_offers": (f"{_USER_ITEM_SCHEMA}, strategy string", None),
    "quarantine/online_recall": (_REJECTED_SCHEMA, None),
}


class AppendCompactor:
    """Tracks a stream's appends to a table and compacts them every ``BATCHES_PER_FOLD`` batches."""

    def __init__(self, table: Table):
        self._table = table
        self._names: set[str] = set()

    def note(self, write_id: str) -> None:
        self._names.add(dict(self._table.current().last_writes.values())[write_id])
        if len(self._names) >= BATCHES_PER_FOLD:
            self._table.gather(self._names)
            self._names = set()


class IncrementalTable:
    """A sink table whose append cost scales with the batch size rather than the table size.

    Aggregate tables use merge-on-read upserts: each batch appends partial aggregates for the keys
    it changed, and compaction periodically persists the merged result. The table is the only
    state, so there is no watermark and late rows are never dropped.
    """

    def __init__(self, ws: Workspace, name: str):
        self._table = Table(ws.spark, f"{ws.out_dir}/{name}")
        self._small_writes = AppendCompactor(self._table)
        self._schema, self._merge = INCREMENTAL_TABLES[name]

    def exists(self) -> bool:
        return self._table.exists()

    def add(self, batch_df: DataFrame, write_id: str) -> DataFrame:
        """Append a batch idempotently and return its stored rows."""
        stored_df = self._table.append(batch_df, write_id)
        if self._merge:
            self.fold(BATCHES_PER_FOLD)
        else:
            self._small_writes.note(write_id)
        return stored_df

    def fold(self, at_least: int = 1) -> None:
        """Compact the partial aggregates if ``at_least`` batches or more are uncompacted."""
        if len(self._table.current().added) >= at_least:
            self._table.rewrite(self._merge)

    def read(self) -> DataFrame:
        """Return the current rows, merged to one row per key for aggregate tables."""
        table = self._table
        df = (
            table.read()
            if table.exists()
            else table.spark.createDataFrame([], self._schema)
        )
        return self._merge(df) if self._merge else df


def stream_into_table(
    ws: Workspace,
    name: str,
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    live: bool = False,
) -> DataFrame:
    """Merge each batch's aggregates into table ``name`` and return its rows when the stream ends."""
    sink = IncrementalTable(ws, name)
    run_stream(
        ws,
        name,
        stream_df,
        lambda batch_df, write_id: sink.add(aggregate(batch_df), write_id),
        live,
    )
    sink.fold()
    return sink.read()
