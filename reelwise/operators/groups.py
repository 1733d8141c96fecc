"""Skew-tolerant sorting, list aggregation and joins.

Spark already aggregates partially before the shuffle and splits skewed join inputs. It cannot
split a window partition or a collected list, and it cannot anticipate join fan-out, so this
module handles those cases.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    flatten,
    floor,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelwise.sources.scratch import materialize

# A key with more rows than this is skewed: its rows are sorted by many tasks instead of one.
SKEW_THRESHOLD_ROWS = 50_000
# Maximum number of keys treated as skewed, largest first. Keys past it each hold under 0.01% of rows.
MAX_SKEWED_KEYS = 10_000
# Approximate maximum number of join matches per row within one block.
MAX_FAN_OUT = 512
# Target output rows per task for a join of known size.
JOINED_ROWS_PER_TASK = 500_000
# Target rows per sort task when each row holds an array or a vector.
WIDE_ROWS_PER_TASK = 200_000
# Broadcast limit in rows. Long, similar lists compress too well for file size to be reliable.
MAX_BROADCAST_PARTNERS = 2_000_000
# Maximum number of keys inlined in a filter, which can be pushed down to the scan.
MAX_FILTER_KEYS = 1_000

# monotonically_increasing_id stores the row number within a partition in its lowest bits.
_ROW_BITS = 33
_MIN_ROWS_PER_TASK = 5_000

SortOrder = Sequence[Column | str]


def ensure_parallelism(df: DataFrame, *key: str) -> DataFrame:
    """Repartition across all cores for costly per-row work, unless the scan has enough files."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if len(df.inputFiles()) >= num_cores else df.repartition(num_cores, *key)


def repartition_for_fan_out(df: DataFrame, *keys: str, at_least: int = 0) -> DataFrame:
    """Repartition before a fan-out. The explicit count stops AQE coalescing small partitions."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(shuffle_partitions, at_least), *keys)


def num_partitions_for_wide_rows(spark: SparkSession, row_count: int) -> int:
    """Return the partition count for sorting wide rows, whose compressed size is a poor guide."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    # With a single partition, Spark would run all downstream steps in one task too.
    return max(row_count // WIDE_ROWS_PER_TASK + 1, useful_parallelism, 2)


def colocate_by_key(
    df: DataFrame,
    key: Column | str,
    secondary_key: Column | str,
    heavy_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Shuffle wide rows by a new ``part`` column, for windows over it, ``key`` and ``secondary_key``.

    Rows with the same key are colocated, so their shared values compress well in the shuffle.
    Only skewed keys are salted with ``secondary_key``.
    """
    key_hash = xxhash64(key)
    row_count = col("count")
    key_counts = df.groupBy(key_hash.alias("part")).count()
    skewed_counts = sort_array(
        collect_list(when(row_count > heavy_rows, struct(row_count, "part"))), False
    )
    total_rows, skewed_hashes = key_counts.agg(
        F.sum(row_count), F.slice(skewed_counts["part"], 1, MAX_SKEWED_KEYS)
    ).first()
    partition_key = when(
        key_hash.isin(skewed_hashes), xxhash64(key, secondary_key)
    ).otherwise(key_hash)
    num_partitions = num_partitions_for_wide_rows(df.sparkSession, total_rows or 0)
    return df.withColumn("part", partition_key).repartition(num_partitions, "part")


def join_colocated(
    df: DataFrame, lookup: DataFrame, key: str, secondary_key: str
) -> DataFrame:
    """Left join, via :func:`colocate_by_key`, a lookup unique on ``key`` and ``secondary_key``."""
    lookup_values = struct(*lookup.drop(key, secondary_key).columns).alias("found")
    lookup = lookup.dropna(subset=[key, secondary_key]).select(
        key, secondary_key, lookup_values
    )
    combined_df = colocate_by_key(
        df.unionByName(lookup, allowMissingColumns=True), key, secondary_key
    )
    match = first("found", ignorenulls=True).over(
        Window.partitionBy("part", key, secondary_key)
    )
    return (
        combined_df.withColumn("match", match)
        .filter(isnull("found"))
        .select(*df.columns, "match.*")
    )


def prepare_for_skew_join(grouped_df: DataFrame) -> DataFrame:
    """Rebalance rows just grouped or joined by a key before a skewed join on the same key.

    Otherwise Spark would reuse their partitioning and could not split the skewed partition.
    """
    return grouped_df.hint("rebalance")


def collect_keys_if_few(keys: DataFrame) -> list[Row] | None:
    """Collect the distinct keys, or return None if there are too many to inline in a filter."""
    distinct_keys = keys.distinct().limit(MAX_FILTER_KEYS + 1).collect()
    return distinct_keys if len(distinct_keys) <= MAX_FILTER_KEYS else None


class FanOutJoin:
    """An inner join with ``right_df`` that stays balanced when a key has a very high fan-out.

    Such a key's right rows are hashed into blocks by ``salt_col``, and the matching left rows
    are replicated once per block. Each task's output is then proportional to its input.
    """

    def __init__(
        self,
        right_df: DataFrame,
        key: str,
        salt_col: str,
        width: int = MAX_FAN_OUT,
        max_broadcast: int = MAX_BROADCAST_PARTNERS,
    ):
        self._key = key
        self._narrow = right_df
        self._wide_keys = None
        self._partners = right_df
        self._width = width
        self._max_broadcast = max_broadcast
        num_blocks = ceil(count("*") / width).alias("blocks")
        wide_keys = right_df.groupBy(key).agg(num_blocks).filter(col("blocks") > 1)
        [total_blocks] = wide_keys.agg(F.sum("blocks")).first()
        if total_blocks:
            self._wide_keys = materialize(wide_keys)
            self._narrow = prepare_for_skew_join(
                right_df.join(self._wide_keys, key, "left_anti")
            )
            salt = pmod(xxhash64(salt_col), "blocks").alias("block")
            self._wide = right_df.join(self._wide_keys, key).select(
                *right_df.columns, salt
            )
            self._wide_is_small = total_blocks * width <= max_broadcast

    def join(self, df: DataFrame) -> DataFrame:
        return self._with_wide(df.join(self._narrow, self._key), df)

    def join_evenly(
        self,
        df: DataFrame,
        rows_per_task: int = JOINED_ROWS_PER_TASK,
        then_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join a materialized DataFrame whose own keys may also be skewed.

        The output row count is computed first and sets the partition count. Keys with few right
        rows but very many left rows are spread across partitions and broadcast joined. The same
        count sizes the partitions of a downstream aggregation, if ``then_by`` names its columns.
        """
        key = self._key
        output_size = col("size")
        is_narrow = col("partners") <= self._width
        right_counts = self._partners.groupBy(key).agg(count("*").alias("partners"))
        key_counts = df.groupBy(key).count().join(right_counts, key)
        key_counts = key_counts.withColumn("size", col("count") * col("partners"))
        totals = (
            zeroifnull(F.sum(when(condition, output_size)))
            for condition in (is_narrow, ~is_narrow)
        )
        narrow_count, wide_count = key_counts.agg(*totals).first()
        if narrow_count + wide_count <= rows_per_task:
            return self.join(df)

        skewed_keys = key_counts.filter(
            is_narrow & (output_size > rows_per_task // 2)
        ).orderBy(output_size.desc(), key)
        skewed_sizes = dict(
            skewed_keys.select(key, output_size)
            .limit(self._max_broadcast // self._width)
            .collect()
        )
        is_skewed = col(key).isin(list(skewed_sizes))
        skewed_count = sum(skewed_sizes.values())
        min_partitions = (narrow_count - skewed_count) // rows_per_task
        unskewed_df = repartition_for_fan_out(
            df.filter(~is_skewed), key, at_least=min_partitions
        )
        joined_df = unskewed_df.join(
            repartition_for_fan_out(self._narrow, key, at_least=min_partitions), key
        )
        if skewed_sizes:
            skewed_df = repartition_for_fan_out(
                df.filter(is_skewed),
                *df.columns,
                at_least=skewed_count // rows_per_task,
            )
            joined_df = joined_df.union(
                skewed_df.join(broadcast(self._partners.filter(is_skewed)), key)
            )
        joined_df = self._with_wide(joined_df, df, wide_count // rows_per_task)
        min_partitions = (narrow_count + wide_count) // rows_per_task
        return (
            repartition_for_fan_out(joined_df, *then_by, at_least=min_partitions)
            if then_by
            else joined_df
        )

    def _with_wide(
        self, joined_df: DataFrame, df: DataFrame, min_partitions: int = 0
    ) -> DataFrame:
        key = self._key
        if self._wide_keys is None:
            return joined_df
        salt = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
        replicated_df = df.join(self._wide_keys, key).select(*df.columns, salt)
        if self._wide_is_small:
            replicated_df = repartition_for_fan_out(
                replicated_df, *replicated_df.columns, at_least=min_partitions
            )
            salted_df = broadcast(self._wide)
        else:
            salted_df = self._wide.hint("merge")
        return joined_df.unionByName(
            replicated_df.join(salted_df, [key, "block"]).drop("block")
        )


def top_rows(df: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the top ``limit`` rows, ranked in ``place``. Only those reach the single-task window."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).withColumn("place", rank)


def top_per_key(df: DataFrame, key: str, order: SortOrder, limit: int) -> DataFrame:
    """Return the top ``limit`` rows per key, ranked in ``place``. Spark prunes before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= limit)


def number_rows(df: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Add consecutive zero-based row numbers in the given order, without a single-task sort.

    Each range partition numbers its own rows; only the partition sizes are collected.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(sorted_df.withColumn(name, monotonically_increasing_id()))
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(p, 0) for p in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return indexed_df.withColumn(name, offset + col(name) % (1 << _ROW_BITS))


def build_dense_index(
    df: DataFrame, key: str, number: str, count_col: str
) -> DataFrame:
    """Return one row per distinct key, with a zero-based index and its row count."""
    key_counts = df.groupBy(key).agg(count("*").alias(count_col))
    return number_rows(key_counts, [key], number).select(key, number, count_col)


def find_skewed_keys(
    df: DataFrame, key: str, heavy_rows: int = SKEW_THRESHOLD_ROWS
) -> list:
    """Return up to ``MAX_SKEWED_KEYS`` keys with more than ``heavy_rows`` rows, largest first."""
    skewed_counts = df.groupBy(key).count().filter(col("count") > heavy_rows)
    return [
        row[key]
        for row in skewed_counts.orderBy(desc("count"), key)
        .limit(MAX_SKEWED_KEYS)
        .collect()
    ]


def skew_join(
    df: DataFrame, lookup: DataFrame, key: str, skewed_keys: Sequence
) -> DataFrame:
    """Inner join a lookup with about one row per key, using a broadcast join for ``skewed_keys``.

    Spark only splits a skewed partition once it reaches hundreds of megabytes, compressed. Below
    that, a single task sorts all its rows.
    """
    return reduce(DataFrame.union, skew_join_parts(df, lookup, key, skewed_keys))


def skew_join_parts(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    skewed_keys: Sequence,
    row_count: int = 0,
) -> list[DataFrame]:
    """Return the result of :func:`skew_join` as DataFrames with disjoint keys.

    The first is partitioned by the key, so it can be grouped without another shuffle. A large
    ``row_count`` determines its partition count.
    """
    broadcast_parts = []
    if skewed_keys := [value for value in skewed_keys if value is not None]:
        is_skewed = col(key).isin(skewed_keys)
        broadcast_parts = [
            df.filter(is_skewed).join(broadcast(lookup.filter(is_skewed)), key)
        ]
        df = df.filter(~is_skewed)
    if min_partitions := row_count // JOINED_ROWS_PER_TASK:
        df = repartition_for_fan_out(df, key, at_least=min_partitions)
    return [df.join(lookup, key), *broadcast_parts]


def split_skewed_keys(
    df: DataFrame, key: str, heavy_rows: int = SKEW_THRESHOLD_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split into unskewed rows and skewed rows (None if there are none). Keys must not be null."""
    skewed_keys = find_skewed_keys(df, key, heavy_rows)
    if not skewed_keys:
        return df, None
    is_skewed = col(key).isin(skewed_keys)
    return df.filter(~is_skewed), df.filter(is_skewed)


def number_rows_per_key(
    df: DataFrame, key: str, order: SortOrder, heavy_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Add ``place``, the one-based row number within each key in the given order."""
    unskewed_df, skewed_df = split_skewed_keys(df, key, heavy_rows)
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    numbered_df = unskewed_df.withColumn("place", row_number.cast("bigint"))
    return (
        numbered_df
        if skewed_df is None
        else numbered_df.unionByName(_number_skewed_rows(skewed_df, key, order))
    )


def pair_consecutive_values(
    df: DataFrame,
    key: str,
    order: SortOrder,
    value_col: str,
    heavy_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Return each pair of consecutive values within a key as ``earlier`` and ``later``."""
    unskewed_df, skewed_df = split_skewed_keys(df, key, heavy_rows)
    next_value = lead(value_col).over(Window.partitionBy(key).orderBy(*order))
    pairs = unskewed_df.select(
        col(value_col).alias("earlier"), next_value.alias("later")
    ).dropna()
    if skewed_df is None:
        return pairs
    numbered_df = number_rows(skewed_df, [key, *order], "position")
    earlier_df = numbered_df.select(key, "position", col(value_col).alias("earlier"))
    later_df = numbered_df.select(
        key, (col("position") - 1).alias("position"), col(value_col).alias("later")
    )
    return pairs.unionByName(
        earlier_df.join(later_df, [key, "position"]).select("earlier", "later")
    )


def collect_sorted_chunks(
    df: DataFrame, key: str, value_col: str, heavy_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Collect each key's values in ascending order into ``members`` chunks numbered by ``piece``.

    An unskewed key has only ``piece`` 0. A skewed key is split every ``heavy_rows`` values.
    """
    unskewed_df, skewed_df = split_skewed_keys(
        df.select(key, value_col), key, heavy_rows
    )
    chunks = _collect_sorted(unskewed_df, value_col, key).select(
        key, lit(0).alias("piece"), "members"
    )
    return (
        chunks
        if skewed_df is None
        else chunks.union(_chunk_skewed_keys(skewed_df, key, value_col, heavy_rows))
    )


def collect_sorted_lists(
    df: DataFrame, key: str, value_col: str, heavy_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Collect each key's values in ascending order into a single ``members`` array.

    Use this only when the output must have one row per key. A skewed key's values are sorted in
    chunks by many tasks, and the final task only concatenates the chunks.
    """
    unskewed_df, skewed_df = split_skewed_keys(
        df.select(key, value_col), key, heavy_rows
    )
    sorted_lists = _collect_sorted(unskewed_df, value_col, key)
    if skewed_df is None:
        return sorted_lists
    sorted_chunks = sort_array(collect_list(struct("piece", "members")))["members"]
    chunks = _chunk_skewed_keys(skewed_df, key, value_col, heavy_rows)
    return sorted_lists.union(chunks.groupBy(key).agg(flatten(sorted_chunks)))


def _collect_sorted(df: DataFrame, value_col: str, *key: str) -> DataFrame:
    return df.groupBy(*key).agg(sort_array(collect_list(value_col)).alias("members"))


def _chunk_skewed_keys(
    df: DataFrame, key: str, value_col: str, chunk_size: int
) -> DataFrame:
    chunk_index = floor((col("place") - 1) / chunk_size).cast("int")
    chunked_df = _number_skewed_rows(df, key, [value_col]).withColumn(
        "piece", chunk_index
    )
    return _collect_sorted(chunked_df, value_col, key, "piece")


def _number_skewed_rows(df: DataFrame, key: str, order: SortOrder) -> DataFrame:
    numbered_df = number_rows(df, [key, *order], "position")
    key_offsets = numbered_df.groupBy(key).agg(
        F.min("position").alias("first_position")
    )
    row_number = col("position") - col("first_position") + 1
    # There are at most MAX_SKEWED_KEYS rows to broadcast.
    return numbered_df.join(broadcast(key_offsets), key).select(
        *df.columns, row_number.alias("place")
    )
