"""Text normalization and word tokenization shared by the corpus operators.

Null text is treated as empty. Words are delimited by spaces and the characters U+0009 to U+000D.
Lowercasing affects only A to Z, so results do not depend on the locale or Unicode version.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_count, translate

from reelwise.llm.arrays import Ragged, to_bytes_list, mix64

# Limits on how much text a task processes at once. A longer text gets its own slice, unsplit.
SLICE_BYTES = 2 << 20
SLICE_ROWS = 2048

LOWER_CASE_TABLE = bytes(range(256)).lower()

# Placeholder for the n-gram context before a text's first word.
_START_TOKEN_HASH = np.uint64(1)


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def lower_case(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("long")


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield size-limited row slices of a text column to keep per-word arrays small."""
    offsets = Ragged.from_binary(texts).bounds
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            yield batch[rows]


def translate_bytes(texts: pa.Array, table: bytes = LOWER_CASE_TABLE) -> Ragged:
    """Map the UTF-8 bytes of each text through the translation ``table``."""
    raw = Ragged.from_binary(texts)
    return Ragged(
        np.frombuffer(raw.values.tobytes().translate(table), np.uint8), raw.bounds
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """Tokenized texts, stored as the bytes of each word and the index of each text's first word."""

    spellings: Ragged
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> "Words":
        in_word = ~is_whitespace(texts.values)
        is_boundary = np.concatenate([[True], ~in_word])
        is_boundary[texts.bounds] = True
        is_word_start = in_word & is_boundary[:-1]
        word_bytes = texts.values[in_word]
        word_bounds = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
        text_bounds = np.searchsorted(np.flatnonzero(is_word_start), texts.bounds)
        return cls(Ragged(word_bytes, word_bounds), text_bounds)

    def numbered(self) -> tuple[pa.Array, Ragged]:
        """Dictionary-encode the words, returning the vocabulary and each text's indices into it."""
        encoded = self.spellings.to_binary().dictionary_encode()
        return encoded.dictionary, Ragged(encoded.indices.to_numpy(), self.text_bounds)

    def hashed(self) -> Ragged:
        """Return the 64-bit word hashes of each text."""
        vocabulary, word_ids = self.numbered()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_bytes_list(vocabulary)), np.uint64
        )
        return Ragged(hashes[word_ids.values], word_ids.bounds)


def ngram_hashes(word_hashes: Ragged, order: int) -> Iterator[np.ndarray]:
    """For n = 1 to ``order``, yield the hashes of the n-grams ending at each word."""
    text_starts = word_hashes.bounds[:-1][word_hashes.lengths > 0]
    hashes = word_hashes.values
    yield hashes
    for _ in range(order - 1):
        context = np.roll(hashes, 1)
        context[text_starts] = _START_TOKEN_HASH
        hashes = mix64(context) + word_hashes.values
        yield hashes
