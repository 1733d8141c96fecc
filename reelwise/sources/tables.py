"""Versioned Parquet outputs with atomic, crash-safe commits.

Overwriting a Parquet directory in place deletes the old rows before the new ones exist, and
appending to it duplicates rows when a job is retried. Instead, each write goes to its own
directory and is committed by creating a small manifest that lists the active directories::

    <table>/write=<random name>/part-*.parquet
    <table>/_versions/7.json

Files are never deleted, so concurrent readers keep a consistent snapshot.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from reelwise.session import eager_shuffle_cleanup
from reelwise.sources.external import register_external_table, quote_identifier
from reelwise.sources.filesystem import SharedPath
from reelwise.sources.scratch import COMPRESSION


class OutputVersion(NamedTuple):
    """A snapshot of an output: its last full write and the directories ``added`` since.

    If an append created this version, ``appended`` is the directory it wrote.
    """

    number: int = 0
    base: str | None = None
    added: Sequence[str] = ()
    appended: str | None = None
    schema: Mapping | None = None
    note: Mapping = {}
    last_writes: Mapping[str, Sequence[str]] = {}


class VersionedOutput:
    """Tracks the committed writes under one directory, regardless of file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = SharedPath(spark, path)
        self._known = OutputVersion()

    def current(self) -> OutputVersion:
        """Return the latest version. Numbers are contiguous, so no directory listing is needed."""
        cached = self._known
        number, step = cached.number, 1
        while step:
            found = self._version_file(number + step).exists()
            number, step = (number + step, 2 * step) if found else (number, step // 2)
        if number > cached.number:
            cached = self._known = self._version(number)
        return cached

    def exists(self) -> bool:
        return self.current().number > 0

    def publish(self, write_fn: Callable[[str], object], **note: object) -> str:
        """Call ``write_fn`` with a new path, then commit that path as the current output."""
        dir_name = self._fill(write_fn)
        self._commit(lambda latest: latest._replace(base=dir_name, note=note))
        return f"{self.folder}/{dir_name}"

    def paths(self) -> list[str]:
        """Return the directories in the current version, oldest first."""
        version = self.current()
        dir_names = [
            version.base,
            *version.note.get("moved_buckets", {}).values(),
            *version.added,
        ]
        return [f"{self.folder}/{name}" for name in dict.fromkeys(dir_names) if name]

    def obsolete_paths(self) -> list[str]:
        """Return superseded and uncommitted directories, safe to delete once no job uses them."""
        dir_names = [name for name in self.folder.names() if name.startswith("write=")]
        return sorted(
            {f"{self.folder}/{name}" for name in dir_names} - set(self.paths())
        )

    def _fill(self, write_fn: Callable[[str], object]) -> str:
        dir_name = f"write={uuid.uuid4()}"
        with eager_shuffle_cleanup(self.spark):
            write_fn(f"{self.folder}/{dir_name}")
        return dir_name

    def _commit(
        self, update_fn: Callable[[OutputVersion], OutputVersion]
    ) -> OutputVersion:
        """Commit the next version optimistically, retrying on top of any concurrent commit."""
        while True:
            latest = self.current()
            next_version = update_fn(latest._replace(appended=None))._replace(
                number=latest.number + 1
            )
            with suppress(FileExistsError):
                self._version_file(next_version.number).create_text(
                    json.dumps(next_version._asdict())
                )
                return next_version

    def _version(self, number: int) -> OutputVersion:
        return OutputVersion(**json.loads(self._version_file(number).read_text()))

    def _version_file(self, number: int) -> SharedPath:
        return self.folder / "_versions" / f"{number}.json"


class Table(VersionedOutput):
    """A Parquet table with atomic writes.

    Until the first full write, reads include the ``initial`` rows without copying them. If
    ``catalog_name`` is set, every full write is also registered in the catalog under that name.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial: DataFrame | None = None,
        partition_by: Sequence[str] = (),
        catalog_name: str | None = None,
    ):
        super().__init__(spark, path)
        self._initial = initial
        self._partition_by = list(partition_by)
        self._catalog_name = catalog_name
        self._named: str | None = None

    def read(self, version: OutputVersion | None = None) -> DataFrame:
        """Read a snapshot, by default the latest. Later writes do not affect the result."""
        version = version or self.current()
        base_df = self._load(version, [version.base]) if version.base else self._initial
        return self._with_added(base_df, version)

    def published(self) -> DataFrame:
        """Read the table through the catalog if it has a catalog name, otherwise directly."""
        if not self._catalog_name:
            return self.read()
        self._update_name()
        return self.spark.table(quote_identifier(self._catalog_name))

    def added_since(self, start_version: OutputVersion) -> DataFrame | None:
        """Return the rows appended after ``start_version``, or None if there was no append."""
        latest = self.current()
        appended_dirs = self._appends_after(start_version)(latest)
        return self._load(latest, appended_dirs) if appended_dirs else None

    def written(self, write_id: str | None) -> DataFrame | None:
        """Return the rows appended under ``<writer>.<step>`` if that is the writer's latest ID."""
        version = self.current()
        last_id, dir_name = version.last_writes.get(
            _parse_writer_id(write_id or ""), ("", None)
        )
        return (
            self._load(version, [dir_name])
            if dir_name and last_id == write_id
            else None
        )

    def append(self, df: DataFrame, write_id: str | None = None) -> DataFrame:
        """Append rows and return the stored copy. A retry with the same ``write_id`` is a no-op."""
        if committed_df := self.written(write_id):
            return committed_df
        dir_name = self._write(df)
        writer_entry = (
            {_parse_writer_id(write_id): (write_id, dir_name)} if write_id else {}
        )

        def apply_append(latest: OutputVersion) -> OutputVersion:
            return latest._replace(
                added=[*latest.added, dir_name],
                appended=dir_name,
                schema=df.schema.jsonValue(),
                last_writes={**latest.last_writes, **writer_entry},
            )

        return self._load(self._commit(apply_append), [dir_name])

    def replace(self, df: DataFrame, **note: object) -> DataFrame:
        """Overwrite the table, creating it if absent, and return its new content."""
        return self._replace(self.current(), df, note)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Overwrite the table with ``transform`` applied to it, preserving concurrent appends."""
        snapshot = self.current()
        return self._replace(snapshot, transform(self.read(snapshot)), snapshot.note)

    def insert_new(self, df: DataFrame, key: str) -> DataFrame:
        """Insert the rows whose key is not in the table yet, and return the whole table.

        When keys increase over time, Parquet statistics let the scan skip older data.
        """
        if self.exists():
            [min_key] = df.agg(F.min(key)).first()
            existing_keys = self.read().select(key).filter(col(key) >= lit(min_key))
            df = df.join(existing_keys, key, "left_anti").select(*df.columns)
        self.append(df)
        return self.read()

    def gather(self, candidate_dirs: Collection[str]) -> None:
        """Compact the given append directories into one, skipping any that are already superseded."""
        snapshot = self.current()
        dir_names = [name for name in snapshot.added if name in candidate_dirs]
        if not dir_names:
            return
        compacted = self._write(self._load(snapshot, dir_names).hint("rebalance"))

        def apply_compaction(latest: OutputVersion) -> OutputVersion:
            remaining = [name for name in latest.added if name not in dir_names]
            return (
                latest._replace(added=[*remaining, compacted])
                if set(dir_names) <= set(latest.added)
                else latest
            )

        self._commit(apply_compaction)

    def _replace(
        self, snapshot: OutputVersion, df: DataFrame, note: Mapping
    ) -> DataFrame:
        dir_name, layout = self._write_whole(df)
        updates = {
            "base": dir_name,
            "schema": df.schema.jsonValue(),
            "note": {**note, **layout},
        }
        list_appends = self._appends_after(snapshot)
        version = self._commit(
            lambda latest: latest._replace(added=list_appends(latest), **updates)
        )
        if self._catalog_name:
            self._update_name()
        return self._load(version, [dir_name])

    def _update_name(self) -> None:
        """Register the last full write in the catalog, which an interrupted job may not have done."""
        while (version := self.current()).base != self._named:
            path = str((self.folder / version.base).qualified())
            register_external_table(
                self._load(version, [version.base]), path, self._catalog_name
            )
            self._named = version.base

    def _appends_after(
        self, start_version: OutputVersion
    ) -> Callable[[OutputVersion], list[str]]:
        """Return a function that lists the appends after ``start_version`` up to a given version.

        The list includes appends that another job has since compacted or overwritten.
        """
        get_append_dir = cache(lambda number: self._version(number + 1).appended)
        return lambda end: list(
            filter(None, map(get_append_dir, range(start_version.number, end.number)))
        )

    def _write_whole(self, df: DataFrame) -> tuple[str, Mapping]:
        return self._write(df), {}

    def _write(self, df: DataFrame) -> str:
        if self._partition_by:
            df = df.hint("rebalance", *self._partition_by)
        return self._write_files(df, *self._partition_by)

    def _write_files(self, df: DataFrame, *partition_by: str) -> str:
        writer = df.write.option("compression", COMPRESSION)
        return self._fill(writer.partitionBy(*partition_by).parquet)

    def _with_added(
        self, base_df: DataFrame | None, version: OutputVersion
    ) -> DataFrame:
        if base_df is None and not version.added:
            raise FileNotFoundError(f"{self.folder} holds no finished write")
        added_df = self._load(version, version.added) if version.added else None
        return (
            base_df.unionByName(added_df)
            if base_df and added_df
            else base_df or added_df
        )

    def _load(
        self,
        version: OutputVersion,
        dir_names: Sequence[str],
        predicate: str | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        reader = self.spark.read.schema(schema).option("basePath", str(self.folder))
        df = reader.parquet(*(f"{self.folder}/{name}" for name in dir_names))
        return (df.filter(predicate) if predicate else df).select(*schema.names)


def _parse_writer_id(write_id: str) -> str:
    return write_id.partition(".")[0]
