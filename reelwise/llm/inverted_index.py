"""An inverted index with size-bounded shards and corpus-wide term statistics."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    spark_partition_id,
)

from reelwise.llm.arrays import (
    lengths_to_offsets,
    batch_by_size,
    to_single_row_binary,
    to_single_row_list,
    concat_ranges,
    run_starts,
)
from reelwise.llm.rows import LARGE_ROW_WRITE_OPTIONS, store
from reelwise.llm.text import Words, split_batches, text_or_empty, translate_bytes
from reelwise.session import holding_setting

# Target bytes of input text per shard, and the minimum size counted per document.
SHARD_BYTES = 40 << 20
MIN_DOCUMENT_BYTES = 1024

# Represents a null ID in the index.
NULL_ID_SENTINEL = 2**63 - 1

_SORT_BATCH_SIZE = 1 << 18
_TERM_TRANSLATION_TABLE = bytes.maketrans(
    (ascii_uppercase + punctuation).encode(),
    (ascii_lowercase + " " * len(punctuation)).encode(),
)
_SHARD_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, terms array<binary>, list_lengths array<long>, "
    "docs binary, frequencies binary"
)


@dataclass(frozen=True)
class InvertedIndex:
    """A sharded inverted index.

    ``shards`` has one row per shard. ``terms`` has each term's document frequency (``documents``).

    Each shard numbers its documents in ascending ID order. ``docs`` and ``frequencies`` hold its
    posting lists as 32-bit integers, concatenated in the order of the shard's ``terms``.
    """

    shards: DataFrame
    terms: DataFrame

    def save(self, path: str) -> None:
        self.shards.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(
            f"{path}/shards", compression="zstd"
        )
        self.terms.write.parquet(f"{path}/terms", compression="zstd")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "InvertedIndex":
        return cls(
            spark.read.parquet(f"{path}/shards"), spark.read.parquet(f"{path}/terms")
        )


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> InvertedIndex:
    """Index all terms within each input partition, without shuffling text or postings.

    Terms are lowercased words, further split on ASCII punctuation. Null and empty texts count as
    documents with no terms. Duplicate rows and null IDs are indexed normally, and other columns
    are ignored.
    """
    texts = docs.select(id_or_sentinel("doc_id"), text_or_empty())
    shards = texts.mapInArrow(partial(_build_index_shards, shard_bytes), _SHARD_SCHEMA)
    # Cap the batch size: both the JVM (off-heap) and Python keep several copies of the largest one.
    with holding_setting(
        docs.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", "4m"
    ):
        shards = store(
            shards.withColumn("partition", spark_partition_id()),
            **LARGE_ROW_WRITE_OPTIONS,
        )
    posting_counts = shards.select(
        inline(arrays_zip("terms", "list_lengths")).alias("term", "length")
    )
    terms = posting_counts.groupBy("term").agg(F.sum("length").alias("documents"))
    return InvertedIndex(shards, store(terms))


def id_or_sentinel(col_name: str) -> Column:
    return coalesce(col(col_name).cast("long"), lit(NULL_ID_SENTINEL)).alias(col_name)


def term_frequencies(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct terms and a ``(3, n)`` array of term index, text index and frequency."""
    terms, term_ids = Words.of(
        translate_bytes(texts, _TERM_TRANSLATION_TABLE)
    ).numbered()
    pairs = np.sort(
        term_ids.values.astype(np.int64) * len(texts) + term_ids.row_numbers()
    )
    starts = run_starts(pairs)
    frequencies = np.diff(starts, append=len(pairs))
    return terms, np.stack([*np.divmod(pairs[starts], len(texts)), frequencies]).astype(
        np.int32
    )


def _build_index_shards(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def estimate_size(batch: pa.RecordBatch) -> int:
        return max(batch.nbytes, MIN_DOCUMENT_BYTES * len(batch))

    for shard_batches in batch_by_size(
        split_batches(batches), estimate_size, shard_bytes
    ):
        yield _build_index_shard(shard_batches)
        del shard_batches
        pa.default_memory_pool().release_unused()


def _build_index_shard(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Build a shard by scattering postings into their lists, then sorting a few lists at a time."""
    vocabularies, postings = map(
        list, zip(*(term_frequencies(batch["text"]) for batch in batches))
    )
    terms = pa.chunked_array(vocabularies).dictionary_encode().combine_chunks()
    term_ids_by_batch = np.split(
        terms.indices.to_numpy(), np.cumsum(list(map(len, vocabularies)))[:-1]
    )
    del vocabularies
    doc_ids = np.concatenate([batch["doc_id"].to_numpy() for batch in batches])
    local_doc_ids = np.argsort(np.argsort(doc_ids))
    list_lengths = np.zeros(len(terms.dictionary), np.int64)
    for term_ids, (term, _, _) in zip(term_ids_by_batch, postings):
        list_lengths[term_ids] += np.bincount(term, minlength=len(term_ids))

    offsets = lengths_to_offsets(list_lengths)
    doc_lengths = np.zeros(len(doc_ids), np.int64)
    write_offsets, (docs, frequencies) = offsets[:-1].copy(), np.empty(
        (2, offsets[-1]), np.int32
    )
    for term_ids, batch_start in zip(
        term_ids_by_batch, lengths_to_offsets(list(map(len, batches)))
    ):
        term, row, frequency = postings.pop(0)
        counts = np.bincount(term, minlength=len(term_ids))
        doc = local_doc_ids[batch_start + row]
        positions = concat_ranges(write_offsets[term_ids], counts)
        docs[positions], frequencies[positions] = doc, frequency
        write_offsets[term_ids] += counts
        doc_lengths += np.bincount(doc, frequency, len(doc_ids)).astype(np.int64)
    for start, end in pairwise(
        [*run_starts(offsets[:-1] // _SORT_BATCH_SIZE), len(list_lengths)]
    ):
        span = slice(offsets[start], offsets[end])
        term = np.repeat(np.arange(end - start), list_lengths[start:end])
        sort_order = np.argsort(term * len(doc_ids) + docs[span], kind="stable")
        docs[span], frequencies[span] = (
            docs[span][sort_order],
            frequencies[span][sort_order],
        )
    return pa.record_batch(
        {
            "doc_ids": to_single_row_list(np.sort(doc_ids)),
            "lengths": to_single_row_list(doc_lengths),
            "terms": to_single_row_list(terms.dictionary),
            "list_lengths": to_single_row_list(list_lengths),
            "docs": to_single_row_binary(docs),
            "frequencies": to_single_row_binary(frequencies),
        }
    )
