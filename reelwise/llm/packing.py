"""Packing documents into training sequences with little padding."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    least,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelwise.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from reelwise.llm.packing_plan import plan_windows
from reelwise.llm.rows import broadcast_if_small, running_totals, store
from reelwise.llm.text import text_or_empty
from reelwise.llm.tokens import Vocabulary

WINDOW = 2048
# For planning, lengths are rounded up into at most this many equal-width buckets.
LENGTH_STEPS = 256


@dataclass(frozen=True)
class Packing:
    """Document chunks and their sequence assignments. ``ids`` are little-endian uint32 token ids."""

    pieces: DataFrame
    places: DataFrame
    window: int

    def placed(self, *columns: Column | str) -> DataFrame:
        """Return each chunk with its ``sequence_id`` and its ``offset`` within that sequence.

        A chunk covers ``length`` tokens from position ``start`` of document ``doc_id``, which has
        ``doc_tokens`` tokens in total. Use ``columns`` to add ``ids`` or expressions derived from
        it; these are evaluated before any shuffle.
        """
        projected = self.pieces.select(
            "piece", "doc_id", "start", "length", *columns, "doc_tokens"
        )
        return projected.join(broadcast_if_small(self.places), "piece").drop("piece")

    def sequences(self, pad_id: int) -> DataFrame:
        """Return one row per sequence: ``sequence_id``, ``ids``, ``doc_ids`` and ``lengths``.

        Token ids are padded to the window size, unless their count is already a power of two.
        """
        chunk = struct("offset", "doc_id", "length", "ids")
        # The collected list is bounded: a sequence cannot have more chunks than tokens.
        grouped = self.placed("ids").groupBy("sequence_id")
        sequence_chunks = grouped.agg(sort_array(collect_list(chunk)).alias("pieces"))
        ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
        padded = rpad("ids", 4 * self.window, lit(pad_id.to_bytes(4, "little")))
        return sequence_chunks.withColumn("ids", ids).select(
            "sequence_id",
            when(bit_count(length("ids")) > 1, padded)
            .otherwise(col("ids"))
            .alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, window: int = WINDOW
) -> Packing:
    """Assign every token of every document, including its end token, to exactly one sequence.

    A document that fits in a window is never split; a longer one is split into full-window chunks
    and a shorter remainder. Only the length histogram is collected to the driver. The resulting
    plan maps chunk ranks to sequences, so Spark only has to rank the chunks.

    A null or empty text consists of the end token only. Duplicate rows are each packed, and null
    ids are kept. Ties in length are broken by hash, so the packing is deterministic for the same
    rows. Other columns are ignored, and empty input produces no chunks.
    """
    if window < 1:
        raise ValueError("a window holds at least one token")
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    chunks = texts.mapInArrow(
        partial(_split_documents, vocabulary, window),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )
    key_columns = {
        "piece": monotonically_increasing_id(),
        "draw": xxhash64(*chunks.columns),
    }
    chunks = store(chunks.withColumns(key_columns))

    bucket_width = -(-window // LENGTH_STEPS)
    length_bucket = least(
        ceil(col("length") / bucket_width), lit(window // bucket_width)
    ).alias("steps")
    bucketed = chunks.select("piece", "draw", "length", length_bucket)
    histogram = np.zeros(window // bucket_width + 1, np.int64)
    for bucket, count in bucketed.groupBy("steps").count().collect():
        histogram[bucket] = count

    ranked, _ = running_totals(bucketed, ["steps", "draw"], rank=lit(1))
    relative_rank = col("rank") - col("first_rank")
    # Safe to broadcast: the size of the plan depends only on LENGTH_STEPS.
    assigned = ranked.join(
        broadcast(_build_plan_table(docs.sparkSession, histogram)), "steps"
    )
    assigned = assigned.filter((relative_rank >= 0) & (relative_rank < col("pieces")))
    assigned = assigned.withColumn(
        "sequence_id", col("first_sequence") + relative_rank % col("sequences")
    )
    window_spec = Window.partitionBy("sequence_id").orderBy(desc("rank"))
    offset = F.sum("length").over(window_spec) - col("length")
    placements = store(assigned.select("piece", "sequence_id", offset.alias("offset")))
    return Packing(chunks, placements, window)


def _split_documents(
    vocabulary: Vocabulary, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, token_ids in vocabulary.encode(batches):
        chunk_counts = -(-token_ids.lengths // window)
        doc_indices = np.repeat(np.arange(len(token_ids)), chunk_counts)
        starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * window
        lengths = np.minimum(token_ids.lengths[doc_indices] - starts, window)
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_ids.lengths[doc_indices],
                "ids": Ragged(
                    token_ids.values, lengths_to_offsets(lengths)
                ).to_binary(),
            }
        )


def _build_plan_table(spark: SparkSession, histogram: np.ndarray) -> DataFrame:
    """Build the packing plan as a DataFrame.

    Each row assigns a range of ranks from one length bucket round-robin to a range of sequences.
    """
    next_rank = lengths_to_offsets(histogram).tolist()
    next_sequence = 0
    rows = []
    for chunk_counts, num_sequences in plan_windows(histogram):
        for bucket, per_sequence in chunk_counts.items():
            rows.append(
                (
                    bucket,
                    next_rank[bucket],
                    per_sequence * num_sequences,
                    next_sequence,
                    num_sequences,
                )
            )
            next_rank[bucket] += per_sequence * num_sequences
        next_sequence += num_sequences
    column_names = ["steps", "first_rank", "pieces", "first_sequence", "sequences"]
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(list(columns), column_names))
