"""Bucketed tables whose lookup and upsert costs scale with the number of keys accessed."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from reelwise.operators.groups import (
    collect_keys_if_few,
    prepare_for_skew_join,
    num_partitions_for_wide_rows,
)
from reelwise.sources.scratch import materialize
from reelwise.sources.tables import Table, OutputVersion


def look_up(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``row_key`` is in the single-column ``keys``, using one semi join."""
    return df.join(
        prepare_for_skew_join(keys.toDF("row_key").distinct()), "row_key", "left_semi"
    )


class KeyedTable(Table):
    """A table with files sorted by ``row_key`` and full writes partitioned by its hash ``bucket``.

    The bucket count equals the writing session's number of shuffle partitions.
    """

    sort_order: tuple[str, ...] = ("row_key",)
    # SQL expression hashed to assign the bucket. Full writes record it in the metadata for readers.
    bucket_key = "row_key"

    def read(self, version: OutputVersion | None = None) -> DataFrame:
        version = version or self.current()
        if not version.note.get("moved_buckets"):
            return super().read(version)
        return self._with_added(
            self._buckets(version, range(version.note["buckets"])), version
        )

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, pruning buckets and row groups for small key sets."""
        version = self.current()
        keys = keys.toDF("row_key")
        key_rows = collect_keys_if_few(keys.select("row_key", _bucket(version.note)))
        if key_rows is None:
            return look_up(self.read(version), keys)
        buckets = {row.bucket for row in key_rows}
        base = self._buckets(version, buckets) if version.base else self._initial
        return self._with_added(base, version).filter(
            self._has_key([key for key, _ in key_rows])
        )

    def upsert(self, updates: DataFrame) -> None:
        """Upsert rows by key, rewriting only the buckets that change.

        Assumes a single writer that uses only ``replace`` and this method.
        """

        def with_row_hash(df: DataFrame) -> DataFrame:
            return df.withColumn("digest", xxhash64(to_json(struct(*updates.columns))))

        version = self.current()
        layout = version.note
        join_keys = ["row_key", "digest"]
        changed = with_row_hash(updates).join(
            with_row_hash(self.read(version)), join_keys, "left_anti"
        )
        changed = materialize(changed.select(*updates.columns))
        changed_buckets = [
            row.bucket for row in changed.select(_bucket(layout)).distinct().collect()
        ]
        if changed_buckets:
            unchanged = self._buckets(version, changed_buckets).join(
                changed, "row_key", "left_anti"
            )
            dir_name = self._write_buckets(changed.unionByName(unchanged), layout)
            moved_buckets = version.note["moved_buckets"] | dict.fromkeys(
                map(str, changed_buckets), dir_name
            )
            self._commit(
                lambda current: current._replace(
                    note={**current.note, "moved_buckets": moved_buckets}
                )
            )

    def _has_key(self, keys: list[str]) -> Column:
        return col("row_key").isin(keys)

    def _buckets(self, version: OutputVersion, buckets: Iterable[int]) -> DataFrame:
        bucket_dirs = {
            b: version.note["moved_buckets"].get(str(b), version.base) for b in buckets
        }
        paths = [
            f"{dir_name}/bucket={bucket}" for bucket, dir_name in bucket_dirs.items()
        ]
        if existing_paths := [path for path in paths if (self.folder / path).exists()]:
            return self._load(
                version,
                existing_paths,
                f"bucket IN ({', '.join(map(str, bucket_dirs))})",
            )
        return self.spark.createDataFrame([], StructType.fromJson(version.schema))

    def _write_whole(self, df: DataFrame) -> tuple[str, Mapping]:
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        layout = {
            "buckets": num_buckets,
            "bucket_key": self.bucket_key,
            "moved_buckets": {},
        }
        return self._write_buckets(df, layout), layout

    def _write_buckets(self, df: DataFrame, layout: Mapping) -> str:
        repartitioned = self._deal(df.select("*", _bucket(layout)))
        ordered = repartitioned.sortWithinPartitions("bucket", *self.sort_order)
        return self._write_files(ordered, "bucket")

    def _deal(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", "bucket")

    def _write(self, df: DataFrame) -> str:
        return super()._write(df.sortWithinPartitions(*self.sort_order))


class PairTable(KeyedTable):
    """A table keyed by ``<user>:<item_id>`` with an ``item_id`` column, bucketed and sorted by item.

    Clustering by item lets values repeated across an item's rows compress well.
    """

    sort_order = ("item_id", "row_key")
    bucket_key = "substring_index(row_key, ':', -1)"

    def _has_key(self, keys: list[str]) -> Column:
        item_ids = [
            lit(key.rpartition(":")[2]).try_cast("bigint") for key in keys if key
        ]
        return col("item_id").isin(item_ids) & super()._has_key(keys)

    def _deal(self, df: DataFrame) -> DataFrame:
        num_partitions = num_partitions_for_wide_rows(self.spark, df.count())
        return df.repartitionByRange(num_partitions, "bucket", *self.sort_order)


def _bucket(layout: Mapping) -> Column:
    key = expr(layout.get("bucket_key", KeyedTable.bucket_key))
    return pmod(xxhash64(key), lit(layout.get("buckets", 1))).alias("bucket")
