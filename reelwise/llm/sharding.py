"""Contiguous shards of nearly equal byte size, using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from reelwise.llm.rows import running_totals, store
from reelwise.llm.text import text_or_empty

ROW_OVERHEAD_BYTES = 16


def assign_shards(
    docs: DataFrame, num_shards: int, extra_cols: Sequence[Column] = ()
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``shard``, ``slot`` and ``extra_cols`` for each document.

    Documents are ordered by ``doc_id`` and their cumulative byte range is split evenly. Each goes
    to the shard containing its midpoint, so a shard deviates from its target size by at most the
    largest document's size. A document larger than the target may leave an adjacent shard empty.
    ``slot`` is the 0-based row number within a shard. ``size`` is the text's length in UTF-8 bytes
    (0 for null) plus the row overhead.

    Null ids sort first, and rows with the same id are ordered by text hash. Duplicate rows each get
    their own slot. Other columns are ignored, and empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES
    sized = docs.select(
        "doc_id", size.alias("size"), xxhash64("text").alias("text_hash"), *extra_cols
    )
    with_offsets, totals = running_totals(
        sized, ["doc_id", "text_hash"], bytes_before=col("size"), rows_before=lit(1)
    )
    twice_midpoint = (2 * col("bytes_before") + col("size")).cast("decimal(20, 0)")
    shard = call_function(
        "div", twice_midpoint * num_shards, lit(2 * totals["bytes_before"])
    )
    assigned = store(with_offsets.withColumn("shard", shard.cast("int")))
    shard_starts = assigned.groupBy("shard").agg(
        F.min("rows_before").alias("first_row")
    )
    slot = (col("rows_before") - col("first_row")).alias("slot")
    # The broadcast side has only one row per shard.
    return assigned.join(broadcast(shard_starts), "shard").select(
        "doc_id", "size", "shard", slot, *sized.columns[3:]
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write ``slot`` and the full ``document`` to one Parquet directory ``shard=<n>`` per shard."""
    assigned = assign_shards(docs, num_shards, [struct("*").alias("document")])
    sorted_df = assigned.select("shard", "slot", "document").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
