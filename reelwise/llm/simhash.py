"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from reelwise.llm.arrays import concat_ranges
from reelwise.llm.components import connected_components
from reelwise.llm.hamming import find_hamming_edges
from reelwise.llm.rows import repeat_rows, row_key, store
from reelwise.llm.text import Words, iter_text_slices, text_or_empty, translate_bytes
from reelwise.operators.groups import prepare_for_skew_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 18


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint of the bits set in over half of a text's XXH64 shingle hashes.

    A shingle is ``shingle_words`` consecutive lowercased words joined by spaces; duplicates are
    counted. A shorter text is a single shingle. Null text, or text with no words, hashes to 0.
    """

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        result = np.zeros(len(texts), np.int64)
        for rows in iter_text_slices(texts):
            result[rows] = _compute_fingerprints(
                Words.of(translate_bytes(texts[rows])), shingle_words
            )
        return pa.array(result)

    return fingerprints(coalesce(text, lit("")))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``row_key`` per document.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the minimum ``doc_id`` in the connected component. Only that row is
    ``kept``; duplicate rows all appear in the output, but at most one is kept. Null ids sort last.
    Texts with no words share a fingerprint and so form one group. Long texts are not truncated.
    Other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 64:
        raise ValueError(
            "a shingle needs a word, and the distance lies between 0 and 64"
        )
    row_id = monotonically_increasing_id().alias("row")
    sort_key = struct(isnull("doc_id").alias("unnamed"), row_key("text"), row_id).alias(
        "rank"
    )
    df = store(
        docs.select(
            simhash(text_or_empty(), shingle_words).alias("fingerprint"), sort_key
        )
    )

    nodes = store(df.groupBy("fingerprint").agg(F.min("rank").alias("first")))
    roots = connected_components(find_hamming_edges(nodes, max_distance))
    with_roots = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = store(with_roots.withColumn("root", coalesce("root", "fingerprint")))
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    labels = with_roots.drop("first").join(
        prepare_for_skew_join(representatives), "root"
    )
    return df.join(labels, "fingerprint").select(
        "rank.row_key.doc_id",
        "fingerprint",
        col("first.row_key.doc_id").alias("component_id"),
        (col("rank.row") == col("first.row")).alias("kept"),
        "rank.row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the document ``near_duplicate_groups`` keeps from each group, with all its columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return repeat_rows(
        docs, row_key("text"), groups.withColumn("copies", groups.kept.cast("int"))
    )


def _compute_fingerprints(words: Words, shingle_words: int) -> np.ndarray:
    word_bytes = words.spellings
    word_counts = np.diff(words.text_bounds)
    joined = np.insert(word_bytes.values, word_bytes.bounds[1:], ord(" ")).tobytes()
    word_starts = word_bytes.bounds + np.arange(len(word_bytes) + 1)

    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_ids = np.repeat(np.arange(len(word_counts)), shingle_counts)
    starts = concat_ranges(words.text_bounds[:-1], shingle_counts)

    byte_counts = np.zeros((8, len(word_counts) * 256))
    for i in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        start = starts[i : i + _SHINGLE_BATCH_SIZE]
        text_id = text_ids[i : i + _SHINGLE_BATCH_SIZE]
        stop = np.minimum(start + shingle_words, words.text_bounds[text_id + 1])
        spans = zip(word_starts[start].tolist(), (word_starts[stop] - 1).tolist())
        hashes = np.array(
            [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8"
        )
        for counts, values in zip(byte_counts, hashes.view(np.uint8).reshape(-1, 8).T):
            counts += np.bincount(text_id * 256 + values, minlength=len(counts))

    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
    bit_counts = np.hstack(
        byte_counts.reshape(8, -1, 256) @ byte_to_bits.astype(np.float64)
    )
    return np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    ).view("<i8")
