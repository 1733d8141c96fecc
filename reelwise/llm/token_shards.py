"""Write and read token IDs as binary shards, pre-shuffled into training order.

The documents' token IDs are concatenated into one stream and split into fixed-length sequences. A
keyed permutation assigns each sequence a slot (its position in training order), and each shard
holds a contiguous range of slots. A trainer reads the shards sequentially and can resume from any
slot with a single seek::

    <path>/shard-000000.bin   little-endian token IDs, contiguous sequences, no header
    <path>/documents/         Parquet: doc_id, stream_offset, n_tokens
    <path>/manifest.json      shard layout, written last
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    explode,
    floor,
    lit,
    make_valid_utf8,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
)

from reelwise.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from reelwise.llm.feistel import FeistelPermutation
from reelwise.llm.files import create_file, create_output_dir, open_file
from reelwise.llm.rows import long_array, partition_offsets, store
from reelwise.llm.text import text_or_empty
from reelwise.llm.tokens import Vocabulary
from reelwise.session import eager_shuffle_cleanup
from reelwise.sources.filesystem import SharedPath

SEQUENCE_LENGTH = 2048
# By default, target this many shards, with the shard size clamped to SHARD_BYTES_RANGE.
TARGET_SHARD_COUNT = 128
SHARD_BYTES_RANGE = (1 << 20, 512 << 20)
# Write shards in waves so that only a fraction of the tokens is in shuffle files at any time.
NUM_WRITE_WAVES = 4

_READ_BYTES = 8 << 20


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate a slot and map it back to the token stream."""

    tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    pad_id: int
    key: str

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The permutation whose ``forward`` maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.sequences, self.key)

    def locate(self, slot: int) -> tuple[str, int]:
        """Return the shard file name and byte offset of a slot."""
        shard, row = divmod(slot, self.sequences_per_shard)
        return f"shard-{shard:06d}.bin", row * self.stride


def write_token_shards(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    key: str,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_shard: int | None = None,
) -> ShardLayout:
    """Tokenize ``docs`` and write every token exactly once, with sequences shuffled by ``key``.

    The token stream follows the read order of ``docs``, which is recorded in ``documents``. Each
    text is encoded without truncation and followed by the end-of-document ID, which also pads the
    last sequence; a null or empty text produces only that ID. Duplicate rows and rows with a null
    ``doc_id`` are kept, and extra columns are ignored. Empty input produces a manifest and no
    shards. ``path`` must be new or empty.
    """
    if sequence_length < 1 or (
        sequences_per_shard is not None and sequences_per_shard < 1
    ):
        raise ValueError("sequences and shards cannot be empty")
    folder = create_output_dir(docs.sparkSession, path)
    dtype = np.dtype("<u2" if vocabulary.size <= 1 << 16 else "<u4")
    stream, n_tokens = _build_token_stream(docs, vocabulary, dtype)
    shard_bytes = int(
        np.clip(n_tokens * dtype.itemsize // TARGET_SHARD_COUNT, *SHARD_BYTES_RANGE)
    )
    per_shard = (
        sequences_per_shard or shard_bytes // (sequence_length * dtype.itemsize) + 1
    )
    layout = ShardLayout(
        n_tokens, sequence_length, per_shard, dtype.str, vocabulary.end_id, key
    )

    per_wave = max(-(-layout.shards // NUM_WRITE_WAVES), 1)
    for start in range(0, layout.shards, per_wave):
        _write_wave(
            stream,
            str(folder),
            layout,
            range(start, min(start + per_wave, layout.shards)),
        )
    stream.drop("ids").write.parquet(str(folder / "documents"))
    (folder / "manifest.json").create_text(json.dumps(asdict(layout)))
    return layout


def read_layout(spark: SparkSession, path: str) -> ShardLayout:
    return ShardLayout(
        **json.loads((SharedPath(spark, path) / "manifest.json").read_text())
    )


def read_token_shards(spark: SparkSession, path: str, from_slot: int = 0) -> DataFrame:
    """Read the token sequences starting at ``from_slot``.

    The columns are ``slot``, ``shard``, ``sequence_id``, ``n_tokens`` and ``ids``. ``ids`` holds
    the raw bytes; anything after the first ``n_tokens`` token IDs is padding.
    """
    layout = read_layout(spark, path)
    start = min(from_slot // layout.sequences_per_shard, layout.shards)
    shards = spark.range(
        start, layout.shards, numPartitions=max(layout.shards - start, 1)
    )
    read = partial(
        _read_shards, str(SharedPath(spark, path).qualified()), layout, from_slot
    )
    return shards.mapInArrow(
        read, "slot long, shard long, sequence_id long, n_tokens long, ids binary"
    )


def sequence_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``sequence_id`` with the ``doc_ids`` that overlap it, in stream order."""
    seq_len = read_layout(spark, path).sequence_length
    first = col("stream_offset")
    last = col("stream_offset") + col("n_tokens") - 1
    seq_ids = sequence(
        *(call_function("div", pos, lit(seq_len)) for pos in (first, last))
    )
    spans = spark.read.parquet(f"{path}/documents").withColumn(
        "sequence_id", explode(seq_ids)
    )
    # The collected list is bounded: a sequence cannot contain more documents than tokens.
    sorted_docs = sort_array(collect_list(struct("stream_offset", "doc_id")))
    return spans.groupBy("sequence_id").agg(sorted_docs["doc_id"].alias("doc_ids"))


def _build_token_stream(
    docs: DataFrame, vocabulary: Vocabulary, dtype: np.dtype
) -> tuple[DataFrame, int]:
    """Return each document's token IDs and stream offset, along with the total token count."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_offset = 0
        for doc_ids, ids in vocabulary.encode(batches):
            packed_ids = Ragged(ids.values.astype(dtype), ids.bounds).to_binary()
            columns = [doc_ids, batch_offset + ids.bounds[:-1], ids.lengths, packed_ids]
            yield pa.record_batch(columns, ["doc_id", "before", "n_tokens", "ids"])
            batch_offset += len(ids.values)

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    encoded = texts.mapInArrow(
        encode, "doc_id long, before long, n_tokens long, ids binary"
    )
    encoded = store(encoded.withColumn("partition", spark_partition_id()))
    [offsets] = partition_offsets(encoded, "partition", col("n_tokens"))
    offset = long_array(offsets)[col("partition")] + col("before")
    return (
        encoded.select("doc_id", offset.alias("stream_offset"), "n_tokens", "ids"),
        offsets[-1],
    )


def _write_wave(
    stream: DataFrame, folder: str, layout: ShardLayout, shards: range
) -> None:
    """Repartition by shard, sort within partitions, and write each partition to its shard file."""
    per_shard = layout.sequences_per_shard
    slots = range(
        shards.start * per_shard, min(shards.stop * per_shard, layout.sequences)
    )
    chunks = stream.select("stream_offset", "ids").mapInArrow(
        partial(_split_at_sequence_boundaries, layout, slots),
        "slot long, offset long, ids binary",
    )
    partition = floor((col("slot") - slots.start) / per_shard).cast("int")
    ordered = chunks.repartitionById(len(shards), partition).sortWithinPartitions(
        "slot", "offset"
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filename, _ = layout.locate(shards[TaskContext.get().partitionId()] * per_shard)
        with create_file(f"{folder}/{filename}") as file:
            size = sum(
                file.write(Ragged.from_binary(batch["ids"]).values) for batch in batches
            )
        yield pa.record_batch({"size": [size]})

    with eager_shuffle_cleanup(stream.sparkSession):
        [n_bytes] = (
            ordered.select("ids")
            .mapInArrow(write, "size long")
            .agg(F.sum("size"))
            .first()
        )
    if n_bytes != len(slots) * layout.stride:
        raise OSError(
            f"{n_bytes} bytes were written to {folder} for {len(slots)} sequences"
        )


def _split_at_sequence_boundaries(
    layout: ShardLayout, wanted: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and keep the chunks whose slot is in ``wanted``."""
    seq_len = layout.sequence_length

    def assign_slots(starts: np.ndarray, ids: Ragged) -> pa.RecordBatch:
        slots = layout.order.forward(starts // seq_len)
        chunks = pa.record_batch(
            {"slot": slots, "offset": starts % seq_len, "ids": ids.to_binary()}
        )
        return chunks.filter((slots >= wanted.start) & (slots < wanted.stop))

    for batch in batches:
        ids = Ragged.from_binary(batch["ids"], layout.dtype)
        starts = batch["stream_offset"].to_numpy()
        ends = starts + ids.lengths
        chunk_counts = (ends - 1) // seq_len - starts // seq_len + 1
        sequence_starts = concat_ranges(starts // seq_len, chunk_counts) * seq_len
        chunk_starts = np.maximum(sequence_starts, np.repeat(starts, chunk_counts))
        chunk_ends = np.minimum(
            sequence_starts + seq_len, np.repeat(ends, chunk_counts)
        )
        yield assign_slots(
            chunk_starts,
            Ragged(ids.values, lengths_to_offsets(chunk_ends - chunk_starts)),
        )
        if layout.tokens in ends and (pad_len := -layout.tokens % seq_len):
            padding = np.full(pad_len, layout.pad_id, layout.dtype)
            yield assign_slots(
                np.array([layout.tokens]),
                Ragged(padding, lengths_to_offsets([pad_len])),
            )


def _read_shards(
    folder: str, layout: ShardLayout, from_slot: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    seq_len = layout.sequence_length
    batch_size = _READ_BYTES // layout.stride + 1
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        start_slot = max(shard * layout.sequences_per_shard, from_slot)
        stop_slot = min((shard + 1) * layout.sequences_per_shard, layout.sequences)
        with open_file(f"{folder}/{layout.locate(start_slot)[0]}") as file:
            for batch_start in range(start_slot, stop_slot, batch_size):
                slots = np.arange(batch_start, min(batch_start + batch_size, stop_slot))
                data = file.read_at(
                    len(slots) * layout.stride, layout.locate(batch_start)[1]
                )
                ids = np.frombuffer(data, layout.dtype, len(slots) * seq_len)
                seq_ids = layout.order.backward(slots)
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "shard": np.full(len(slots), shard),
                        "sequence_id": seq_ids,
                        "n_tokens": np.minimum(
                            layout.tokens - seq_ids * seq_len, seq_len
                        ),
                        "ids": Ragged(
                            ids, np.arange(len(slots) + 1) * seq_len
                        ).to_binary(),
                    }
                )
