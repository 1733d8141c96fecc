"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from reelwise.llm import bloom
from reelwise.operators.groups import repartition_for_fan_out
from reelwise.session import eager_shuffle_cleanup
from reelwise.sources.scratch import scratch_path

# Broadcast threshold, assuming a few numbers or digests per row. Larger tables use a shuffle join.
BROADCAST_ROWS = 500_000
# Maximum number of copies of a row generated in one batch.
LOT_ROWS = 10_000
# Write options for multi-megabyte rows. Parquet buffers 100 rows before checking their size, and
# Spark reads thousands per batch. With one row per file, neither holds more than one in memory.
LARGE_ROW_WRITE_OPTIONS = {
    "maxRecordsPerFile": "1",
    "parquet.enable.dictionary": "false",
}


def store(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory with the given options and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark)
    with eager_shuffle_cleanup(spark):
        df.write.options(**options).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(stored_df: DataFrame) -> DataFrame:
    """Broadcast a materialized narrow table if it is small, to avoid shuffling the wide side."""
    return broadcast(stored_df) if stored_df.count() <= BROADCAST_ROWS else stored_df


def join_narrow(
    wide: DataFrame, narrow: DataFrame, key: str, keep_unmatched: bool = False
) -> DataFrame:
    """Join a wide table to a materialized narrow one, shuffling as few wide rows as possible.

    A small ``narrow`` is broadcast. Otherwise a Bloom filter of its keys is broadcast, and only the
    wide rows that pass it are shuffled; ``keep_unmatched`` then scans ``wide`` twice. Above the
    filter's capacity, all rows are shuffled. All three strategies give the same result.
    """
    how = "left" if keep_unmatched else "inner"
    count = narrow.count()
    if count <= BROADCAST_ROWS:
        return wide.join(broadcast(narrow), key, how)
    if count > bloom.CAPACITY:
        return wide.join(narrow, key, how)
    # Cast to a common type, since equal keys of different types can hash differently.
    [key_field] = wide.select(key).union(narrow.select(key)).schema
    hashed = xxhash64(col(key).cast(key_field.dataType))
    hits, misses = bloom.split_by_filter(
        wide, hashed, store(bloom.build_filter(narrow, hashed))
    )
    joined = hits.join(narrow, key, how)
    return (
        joined.unionByName(misses, allowMissingColumns=True)
        if keep_unmatched
        else joined
    )


def partition_offsets(
    df: DataFrame, partition: str, *amounts: Column
) -> list[list[int]]:
    """Return each amount's exclusive prefix sums by partition, followed by its grand total.

    Collects one row per partition to the driver.
    """
    sums = {
        row[0]: row[1:]
        for row in df.groupBy(partition).agg(*map(F.sum, amounts)).collect()
    }
    zeros = (0,) * len(amounts)
    ordered_sums = [sums.get(index, zeros) for index in range(max(sums, default=0) + 1)]
    return [list(accumulate(totals, initial=0)) for totals in zip(*ordered_sums)]


def long_array(values: Sequence[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def running_totals(
    df: DataFrame, order: Sequence[Column | str], **amounts: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive running total for each named integer amount. Also return the grand totals.

    Rows are range-partitioned, summed within each partition and offset by the totals of earlier
    partitions. Ties get an arbitrary but fixed order, so a skewed sort key can be split as well.
    """
    order = [*order, "tie_break"]
    tagged = store(df.withColumn("tie_break", monotonically_increasing_id()))
    ranges = store(
        tagged.repartitionByRange(*order).withColumn("range", spark_partition_id())
    )
    offsets = partition_offsets(ranges, "range", *amounts.values())
    window = (
        Window.partitionBy("range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = [
        (
            long_array(prefix_sums)[col("range")] + F.sum(amount).over(window) - amount
        ).alias(name)
        for (name, amount), prefix_sums in zip(amounts.items(), offsets)
    ]
    with_totals = ranges.repartitionById(len(offsets[0]) - 1, "range").select(
        *df.columns, *sums
    )
    return with_totals, {
        name: prefix_sums[-1] for name, prefix_sums in zip(amounts, offsets)
    }


def row_key(*columns: str) -> Column:
    """Build a join key from ``doc_id`` and a hash of ``columns``. Ids may repeat or be null."""
    content_hash = xxhash64(*columns, *map(isnull, columns))
    return struct("doc_id", content_hash.alias("content")).alias("row_key")


def repeat_rows(docs: DataFrame, key: Column, copy_counts: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, according to ``copies`` in ``copy_counts``.

    ``copy_counts`` has one row per document, with ``key`` as its ``row_key``. Rows with the same
    key split its copies evenly, and the row whose JSON sorts first gets the remainder.
    """
    num_rows, copies = F.count("*"), F.sum("copies")
    per_key = copy_counts.groupBy("row_key").agg(
        floor(copies / num_rows).cast("int").alias("each"),
        (copies % num_rows).alias("rest"),
    )
    overrides = store(per_key.filter((col("each") != 1) | (col("rest") > 0)))
    keyed = docs.select(struct("*").alias("document"), key)
    with_copies = join_narrow(keyed, overrides, "row_key", keep_unmatched=True).select(
        "document", coalesce("each", lit(1)).alias("copies")
    )
    remainders = overrides.filter(col("rest") > 0)
    if not remainders.isEmpty():
        row_num = row_number().over(
            Window.partitionBy("row_key").orderBy(to_json("document"))
        )
        ranked = keyed.join(broadcast_if_small(remainders), "row_key").withColumn(
            "place", row_num
        )
        with_copies = with_copies.union(
            _distribute_copies(ranked.filter(col("place") == 1))
        )
    repeated = with_copies.select(
        "document", explode(array_repeat(lit(0), col("copies")))
    )
    return repeated.select("document.*")


def _distribute_copies(remainders: DataFrame) -> DataFrame:
    """Batch each document's ``rest`` copies across tasks, as hot keys can have large remainders."""
    batch_offset = explode(sequence(lit(0), col("rest") - 1, lit(LOT_ROWS)))
    df = repartition_for_fan_out(
        remainders.withColumn("made", batch_offset), "row_key", "made"
    )
    return df.select("document", least(df.rest - df.made, lit(LOT_ROWS)).cast("int"))
