"""Corpus-wide counts for the n-gram ending at each token.

One row per token would make every shuffle many times larger than the text, and frequent n-grams
would cause partition skew. Instead, documents are grouped into blocks. Each block pre-aggregates
its n-grams, sends each distinct n-gram and its local count to the partition that owns its hash
range, and receives the global counts in the same order. Blocks and hash ranges are bounded in
size regardless of n-gram frequency.

N-grams are identified by 64-bit hashes. All n-grams are counted, with no pruning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from reelwise.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    batch_by_size,
    to_single_row_binary,
    to_single_row_list,
    run_starts,
)
from reelwise.llm.rows import long_array, partition_offsets, store
from reelwise.llm.text import Words, ngram_hashes, split_batches, translate_bytes

BLOCK_BYTES = 16 << 20
# Target number of tokens per hash range.
RANGE_TOKENS = 2_500_000

# Words are never empty, so the hash of the empty string can serve as the end-of-text token.
_END_TOKEN_HASH = xxhash.xxh3_64_intdigest(b"")

_BLOCK_SCHEMA = (
    "deleted boolean, doc_ids array<long>, trains array<boolean>, lengths array<long>, "
    "vocabulary binary, tokens binary"
)


@dataclass(frozen=True)
class Block:
    """An in-memory batch of documents, each stored as its word hashes plus an end token."""

    doc_ids: pa.Array
    trains: np.ndarray
    tokens: Ragged

    @classmethod
    def read(cls, row: pa.RecordBatch | pa.Table) -> "Block":
        offsets = lengths_to_offsets(row["lengths"][0].values.to_numpy())
        byte_planes = pa.decompress(
            row["tokens"][0].as_buffer(), 4 * offsets[-1], "zstd"
        )
        indices = (
            np.frombuffer(byte_planes, np.uint8).reshape(4, -1).T.ravel().view("<i4")
        )
        vocabulary = Ragged.from_binary(row["vocabulary"], np.uint64).values
        is_train = row["trains"][0].values.to_numpy(zero_copy_only=False)
        return cls(
            row["doc_ids"][0].values, is_train, Ragged(vocabulary[indices], offsets)
        )

    def row(self, is_deleted: bool) -> pa.RecordBatch:
        encoded = pa.array(self.tokens.values).dictionary_encode()
        # Byte-shuffle the dictionary indices: their mostly zero high bytes compress well together.
        byte_planes = (
            encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4).T.tobytes()
        )
        return pa.record_batch(
            {
                "deleted": [is_deleted],
                "doc_ids": to_single_row_list(self.doc_ids),
                "trains": to_single_row_list(self.trains),
                "lengths": to_single_row_list(self.tokens.lengths),
                "vocabulary": to_single_row_binary(encoded.dictionary.to_numpy()),
                "tokens": [pa.compress(byte_planes, "zstd", asbytes=True)],
            }
        )

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the one ending at each token."""
        *_, hashes = ngram_hashes(self.tokens, order)
        return np.unique(hashes, return_inverse=True)


def build_token_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Encode ``doc_id``, ``text``, ``trains`` and ``deleted`` as materialised token blocks.

    Documents in the deleted split go into separate blocks. ``block`` is a consecutive id from 0.
    """
    blocks = docs.mapInArrow(partial(_encode_blocks, block_bytes), _BLOCK_SCHEMA)
    position_columns = {
        "partition": spark_partition_id(),
        "row": monotonically_increasing_id() % 2**33,
    }
    blocks = store(blocks.withColumns(position_columns))
    [offsets] = partition_offsets(blocks, "partition", lit(1))
    block_id = long_array(offsets)[col("partition")] + col("row")
    return blocks.withColumn("block", block_id.cast("int")).drop(*position_columns)


def count_ngrams(blocks: DataFrame, order: int, num_tokens: int) -> DataFrame:
    """Return global counts of each block's distinct n-grams, one row per block and hash range.

    ``total`` holds counts over all training documents. ``retained`` is set only for deleted blocks
    and holds counts over the training documents outside the deleted split. Both are packed arrays
    of ``count_dtype``. ``types`` sums to the number of distinct n-grams in the training data.
    """
    shuffle_partitions = int(
        blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(shuffle_partitions, -(-num_tokens // RANGE_TOKENS))
    key_schema = "block int, deleted boolean, owner int"
    requests = blocks.mapInArrow(
        partial(_emit_count_requests, order, num_partitions),
        f"{key_schema}, ngrams binary, counts binary",
    )
    responses = requests.repartitionById(num_partitions, "owner").mapInArrow(
        partial(_resolve_count_requests, count_dtype(num_tokens)),
        f"{key_schema}, total binary, retained binary, types long",
    )
    retained = when(col("deleted"), col("retained"))
    return store(responses.withColumns({"retained": retained, "order": lit(order)}))


def count_dtype(num_tokens: int) -> np.dtype:
    """Return the smallest integer dtype that can hold ``num_tokens``."""
    return np.min_scalar_type(num_tokens)


def _encode_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch_group in batch_by_size(
        split_batches(batches), lambda batch: batch.nbytes, block_bytes
    ):
        for is_deleted in (False, True):
            filtered_batches = [
                batch.filter(pc.equal(batch["deleted"], is_deleted))
                for batch in batch_group
            ]
            docs = pa.Table.from_batches(filtered_batches)
            if len(docs):
                word_hashes = [
                    Words.of(translate_bytes(part["text"])).hashed()
                    for part in filtered_batches
                ]
                tokens = np.concatenate(
                    [
                        np.insert(w.values, w.bounds[1:], _END_TOKEN_HASH)
                        for w in word_hashes
                    ]
                )
                lengths = np.concatenate([w.lengths for w in word_hashes]) + 1
                doc_ids = docs["doc_id"].combine_chunks()
                is_train = docs["trains"].to_numpy()
                yield Block(
                    doc_ids, is_train, Ragged(tokens, lengths_to_offsets(lengths))
                ).row(is_deleted)


def _emit_count_requests(
    order: int, owners: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        block = Block.read(row)
        ngrams, ngram_indices = block.ngrams(order)
        train_indices = ngram_indices[np.repeat(block.trains, block.tokens.lengths)]
        counts = np.bincount(train_indices, minlength=len(ngrams)).astype(np.uint32)
        partition_ids = ((ngrams >> 32) * owners >> 32).astype(np.int32)
        starts = run_starts(partition_ids)
        offsets = np.append(starts, len(ngrams))
        yield pa.record_batch(
            {
                "block": pa.repeat(row["block"][0], len(starts)),
                "deleted": pa.repeat(row["deleted"][0], len(starts)),
                "owner": partition_ids[starts],
                "ngrams": Ragged(ngrams, offsets).to_binary(),
                "counts": Ragged(counts, offsets).to_binary(),
            }
        )


def _resolve_count_requests(
    dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    request_batches = list(batches)
    if not request_batches:
        return
    requests = pa.Table.from_batches(request_batches)
    counts = Ragged.from_binary(requests["counts"], np.uint32)
    _, ngram_indices = np.unique(
        Ragged.from_binary(requests["ngrams"], np.uint64).values, return_inverse=True
    )
    total_counts = np.bincount(ngram_indices, counts.values).astype(dtype)
    is_retained = ~np.repeat(requests["deleted"].to_numpy(), counts.lengths)
    retained_counts = np.bincount(ngram_indices, counts.values * is_retained).astype(
        dtype
    )
    distinct_counts = np.zeros(len(requests), np.int64)
    distinct_counts[0] = np.count_nonzero(total_counts)
    responses = {name: requests[name] for name in ("block", "deleted", "owner")} | {
        "total": Ragged(total_counts[ngram_indices], counts.bounds).to_binary(),
        "retained": Ragged(retained_counts[ngram_indices], counts.bounds).to_binary(),
        "types": distinct_counts,
    }
    yield from pa.table(responses).to_batches()
