"""Access to a job's input tables and outputs."""

import json
import logging
import os
import threading
from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import partial, wraps
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelwise.functions.times import format_time
from reelwise.session import force_skew_join_optimization, run_concurrently
from reelwise.sources.cells import CellStore
from reelwise.sources.deliveries import read_delivered_lines
from reelwise.sources.filesystem import SharedPath
from reelwise.sources.inputs import (
    CATALOG_PREFIX,
    CELL_SCHEMA,
    fingerprint_files,
    has_input,
    read_input,
)
from reelwise.sources.keyed import KeyedTable, PairTable
from reelwise.sources.scratch import scratch_path
from reelwise.sources.tables import VersionedOutput, Table

log = logging.getLogger(__name__)

# If this Spark config names a database, full table writes are registered in it.
DATABASE_SETTING = "spark.reelwise.database"

T = TypeVar("T")


class Workspace:
    """The read-only input tables in ``data_dir`` and all outputs in ``out_dir``.

    Jobs with the same ``out_dir`` share tables. Without an ``out_dir``, a job writes to a new
    scratch directory that lasts until the application ends, and its tables are registered in
    the catalog only if ``database`` is passed explicitly.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        database: str | None = None,
    ):
        force_skew_join_optimization(spark)
        self.spark = spark
        self.data_dir = os.fspath(data_dir)
        self.out_dir = os.fspath(out_dir or scratch_path(spark))
        self._database = database or (
            spark.conf.get(DATABASE_SETTING, None) if out_dir else None
        )
        self._results: dict[object, object] = {}
        self._locks: dict[object, threading.Lock] = {}

    def once(self, key: object, compute: Callable[[], T]) -> T:
        """Compute a value on first use and memoize it under ``key`` for the rest of the job."""
        with self.lock(key):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]

    def side_by_side(self, *steps: Callable[["Workspace"], object]) -> list:
        """Run independent steps concurrently on this workspace and return the results in order."""
        return run_concurrently(self.spark, *(partial(step, self) for step in steps))

    def read(self, name: str) -> DataFrame:
        """Read an input table, without any changes written by jobs."""
        return self.once(name, lambda: read_input(self.spark, self.data_dir, name))

    def check_inputs(self, *names: str) -> None:
        """Fail fast, before any write, if an input table is missing or has the wrong schema."""
        for name in names:
            self.read(name)

    def feed(self, name: str, delivery: str | None = None) -> DataFrame:
        """Read a feed from ``delivery`` or ``feeds/<name>``, falling back to ``text_lines``."""
        if raw_path := self._raw_files(name, delivery):
            return read_delivered_lines(
                self.spark, raw_path, self.table(f"ledger/{name}")
            )
        return self.read("text_lines").filter(col("feed") == name).drop("feed")

    def lines_to_load(self, name: str, delivery: str | None = None) -> DataFrame:
        """Read a feed for an incremental load that deduplicates by line number.

        Raw files and ``text_lines`` are numbered independently. Switching sources within a
        workspace raises ValueError, since new lines would be mistaken for ones already loaded.
        """
        lines = self.feed(name, delivery)
        source = "raw files" if self._raw_files(name, delivery) else "text_lines"
        marker_file = SharedPath(self.spark, f"{self.out_dir}/ledger/{name}.source")
        with suppress(FileExistsError):
            marker_file.create_text(source)
        if (recorded_source := marker_file.read_text()) != source:
            raise ValueError(
                f"{self.out_dir} loads {name} from {recorded_source}, not from {source}"
            )
        return lines

    def output(self, name: str) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.out_dir}/{name}")

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        path = f"{self.out_dir}/{name}"
        catalog_name = self._database and f"{self._database}.{name.replace('/', '_')}"
        open_table = partial(Table, self.spark, path, None, partition_by, catalog_name)
        return self.once((path, *partition_by), open_table)

    def keyed_table(self, name: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.out_dir}/{name}")

    def pair_table(self, name: str) -> PairTable:
        return PairTable(self.spark, f"{self.out_dir}/{name}")

    def cells(self, name: str, may_be_new: bool = False) -> CellStore:
        """Return the cell store seeded from the input table of the same name.

        Write-only jobs can pass ``may_be_new`` to use an empty seed if that table is missing.
        """
        if may_be_new and not has_input(self.spark, self.data_dir, name):
            initial_df = self.spark.createDataFrame([], CELL_SCHEMA)
        else:
            initial_df = self.read(name)
        return CellStore(self.spark, f"{self.out_dir}/{name}", initial_df)

    def catalog(self) -> Table:
        """Return the item catalog, seeded from the input table ``item_info``."""
        return Table(
            self.spark, f"{self.out_dir}/item_info", initial=self.read("item_info")
        )

    def items(self) -> DataFrame:
        return self.catalog().read().select(*self.read("item_info").columns)

    def play_log(self) -> Table:
        """Return the table of plays loaded from play logs, partitioned by day."""
        return self.table("logged_actions", partition_by=["action_day"])

    def logged_actions(self) -> DataFrame:
        """Return the loaded plays in the ``user_action`` schema."""
        action_time = format_time(col("acted_at")).alias("action_time")
        return self.play_log().read().select("sn", "item_id", "duration", action_time)

    def actions(self) -> DataFrame:
        """Return the union of the ``user_action`` input and the plays loaded from play logs."""
        input_df = self.read("user_action")
        return (
            input_df.union(self.logged_actions())
            if self.play_log().exists()
            else input_df
        )

    def state(self, name: str) -> list:
        """Return a fingerprint that changes whenever the input or output table ``name`` does."""

        def fingerprint_input() -> str | None:
            exists = has_input(self.spark, self.data_dir, name)
            return fingerprint_files(self.read(name)) if exists else None

        version = self.table(name).current()
        return [
            self.once(("state", name), fingerprint_input),
            version.base,
            *version.added,
        ]

    def quarantine(self, name: str) -> Table:
        """Return the table that stores rejected records and their rejection reasons."""
        return self.table(f"quarantine/{name}")

    def export_text(self, name: str, lines: DataFrame) -> str:
        """Write one string column as text files, replacing the last export, and return the path."""
        return self.output(name).publish(lines.write.text)

    def report(self, name: str, metrics_df: DataFrame) -> dict:
        """Log a one-row summary and save it as JSON under ``reports``."""
        summary = metrics_df.first().asDict()
        log.info("%s: %s", name, summary)
        self.output(f"reports/{name}").publish(
            lambda path: (SharedPath(self.spark, path) / "report.json").create_text(
                json.dumps(summary)
            )
        )
        return summary

    def lock(self, key: object) -> threading.Lock:
        """Return a per-key lock that prevents this job's concurrent steps from duplicating work."""
        return self._locks.setdefault(key, threading.Lock())

    def _raw_files(self, name: str, delivery: str | None) -> str | None:
        if delivery:
            return os.fspath(delivery)
        feed_dir = SharedPath(self.spark, f"{self.data_dir}/feeds/{name}")
        has_feed_dir = (
            not self.data_dir.startswith(CATALOG_PREFIX) and feed_dir.exists()
        )
        return str(feed_dir) if has_feed_dir else None


def once_per_run(compute: Callable[[Workspace], T]) -> Callable[[Workspace], T]:
    """Memoize ``compute`` per workspace so that a job's steps share its result."""

    @wraps(compute)
    def wrapper(ws: Workspace) -> T:
        return ws.once(compute, lambda: compute(ws))

    return wrapper
