"""Wide-column stores, represented as one row per cell version."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from reelwise.functions.times import timestamp_literal
from reelwise.operators.groups import colocate_by_key
from reelwise.sources.keyed import KeyedTable
from reelwise.sources.lease import lease

CELL_KEY_COLUMNS = ("row_key", "col_family", "qualifier")
# Number of puts after which a store is compacted to the latest version of each cell.
PUTS_PER_COMPACTION = 7


def make_cell_columns(
    row_key: Column, family: Column, qualifier: Column, value: Column
) -> list[Column]:
    """Build a cell's columns, except for the version timestamp, which is assigned on write."""
    return [
        row_key.cast("string").alias("row_key"),
        family.alias("col_family"),
        qualifier.cast("string").alias("qualifier"),
        value.cast("string").alias("cell_value"),
    ]


def latest_version(condition: Column | None = None) -> Column:
    """Aggregate cells to the ``written_at`` and ``cell_value`` of the latest version."""
    version = struct("written_at", "cell_value")
    return F.max(version if condition is None else when(condition, version))


def unpivot_to_cells(
    df: DataFrame, key: str, family: str, columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one cell per row and column, using the column name as the qualifier."""
    unpivoted = df.unpivot(key, list(columns), "qualifier", "cell_value")
    return unpivoted.select(
        make_cell_columns(col(key), lit(family), col("qualifier"), col("cell_value"))
    )


class CellStore(KeyedTable):
    """A table of versioned cells. Writes are incremental, so storage grows only with changes."""

    sort_order = ("col_family", "row_key")

    def lease(self) -> AbstractContextManager[None]:
        """Return an advisory lock that guards a read-modify-write against cooperating writers."""
        return lease(self.folder / "_lease")

    def take_in_dump(self) -> None:
        """Import the store's initial dump into buckets, unless it is already imported."""
        if not self.current().base:
            self.rewrite(lambda cells: cells)

    def put(
        self, cells: DataFrame, key_cols: Sequence[Column | str] = CELL_KEY_COLUMNS
    ) -> None:
        """Upsert cells as the latest versions, even if a stored version has a future timestamp.

        Unchanged cells are skipped. ``key_cols`` is the logical key by which readers identify a
        cell. Intended for stores where only the latest version matters.
        """
        is_stored = col("is_stored")
        content = struct("cell_value", *CELL_KEY_COLUMNS)
        stored = self.read().withColumn("is_stored", lit(True))
        combined = cells.unionByName(stored, allowMissingColumns=True)
        # Cells with the same qualifier describe the same entity, so their values are similar.
        combined = colocate_by_key(combined, key_cols[-1], struct(*key_cols[:-1]))
        latest = F.max(when(is_stored, struct("written_at", content.alias("content"))))
        with_latest = combined.withColumn(
            "newest", latest.over(Window.partitionBy("part", *key_cols))
        )
        changed = with_latest.filter(
            is_stored.isNull() & ~col("newest.content").eqNullSafe(content)
        )
        min_written_at = col("newest.written_at") + expr("INTERVAL 1 MILLISECOND")
        written_at = greatest(min_written_at, current_timestamp()).alias("written_at")
        self.append(changed.select(*cells.columns, written_at))
        if len(self.current().added) >= PUTS_PER_COMPACTION:
            self.rewrite(_keep_latest_versions)

    def add_versions(
        self, cells: DataFrame, as_of: datetime, write_id: str | None = None
    ) -> DataFrame:
        """Append cell versions without superseding the existing ones, and return them.

        Each write is offset from ``as_of`` by one more microsecond than the previous write, so two
        jobs with the same ``as_of`` produce distinct versions. When a value is too long for one
        version, its chunks (numbered by ``piece``) are timestamped one second apart.
        """
        chunk_index = (
            col("piece").cast("bigint") if "piece" in cells.columns else lit(0)
        )
        micros = (
            unix_micros(timestamp_literal(as_of))
            + self.current().number
            + chunk_index * 1_000_000
        )
        timestamped = cells.withColumn("written_at", timestamp_micros(micros))
        return self.append(timestamped.drop("piece"), write_id)


def _keep_latest_versions(cells: DataFrame) -> DataFrame:
    latest = cells.groupBy(*CELL_KEY_COLUMNS).agg(latest_version().alias("newest"))
    return latest.select(*CELL_KEY_COLUMNS, "newest.cell_value", "newest.written_at")
