"""Exact deduplication with content-defined chunking, using only Spark's built-in functions.

Chunk boundaries depend on content, so a passage yields the same chunks regardless of its offset.
Chunks are shuffled once and deduplicated byte for byte to verify that their short IDs are
collision-free. Subsequent shuffles carry only each text's list of chunk IDs (its ``recipe``).
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from reelwise.llm.rows import repeat_rows, row_key, store
from reelwise.llm.text import lower_case, text_or_empty

MEAN_CHUNK_WORDS = 128
MAX_CHUNK_CHARS = 16_384
# A chunk ID is a prefix of the chunk's SHA-256, using the first of these widths with no collisions.
IDENTIFIER_BYTES = (8, 12, 16, 32)


def content_defined_chunks(text: Column, mean_words: int = MEAN_CHUNK_WORDS) -> Column:
    """Split text into chunks that concatenate to the original text plus a trailing space.

    A chunk ends at a space where the hash of the two adjacent words is a multiple of
    ``mean_words``. Oversized chunks are split further at fixed lengths.
    """

    def chunk_words(words: Column) -> Column:
        def is_boundary(position: Column) -> Column:
            window_hash = xxhash64(get(words, position - 1), get(words, position))
            return (window_hash % mean_words == 0) | (position == size(words))

        def build_chunk(start: Column, end: Column) -> Column:
            return concat(
                array_join(F.slice(words, start + 1, end - start), " "), lit(" ")
            )

        def split_at(ends: Column) -> Column:
            return zip_with(
                F.slice(array_prepend(ends, 0), 1, size(ends)), ends, build_chunk
            )

        return _bind_once(
            F.filter(sequence(lit(1), size(words)), is_boundary), split_at
        )

    def split_oversized(chunk: Column) -> Column:
        # Without a possessive quantifier, Java recurses at every emoji and overflows the stack.
        subchunks = regexp_extract_all(chunk, lit(f"(?s).{{1,{MAX_CHUNK_CHARS}}}+"), 0)
        return when(octet_length(chunk) > MAX_CHUNK_CHARS, subchunks).otherwise(
            array(chunk)
        )

    return flatten(
        transform(_bind_once(split(text, " "), chunk_words), split_oversized)
    )


def exact_duplicate_groups(
    docs: DataFrame,
    mean_chunk_words: int = MEAN_CHUNK_WORDS,
    identifier_bytes: Sequence[int] = IDENTIFIER_BYTES,
) -> DataFrame:
    """Assign each input row to a group of exact duplicates.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key``.

    Texts are compared in full after ASCII lowercasing, with null treated as empty. The row with
    the highest ``doc_id`` in each group is marked ``kept``; null IDs sort lowest. Identical rows
    each appear in the output and count toward ``group_size``, but only one is kept. Other columns
    are ignored, and empty input produces empty output.
    """
    texts = docs.select(row_key("text"), lower_case(text_or_empty()).alias("text"))
    chunks = content_defined_chunks(col("text"), mean_chunk_words)
    width = _find_collision_free_width(
        texts.select(explode_outer(chunks).alias("chunk")), identifier_bytes
    )
    signatures = texts.select(
        struct("row_key", monotonically_increasing_id().alias("row")).alias("rank"),
        sha2("text", 256).alias("text_sha256"),
        transform(chunks, lambda chunk: substring(_digest(chunk), 1, width)).alias(
            "recipe"
        ),
    )
    signatures = store(signatures)
    groups = signatures.groupBy("recipe").agg(
        F.max("rank").alias("last"), count("*").alias("rows")
    )
    canonical = coalesce("last", "rank")
    return signatures.join(
        store(groups.filter(col("rows") > 1)), "recipe", "left"
    ).select(
        "rank.row_key.doc_id",
        canonical["row_key"]["doc_id"].alias("keep_id"),
        coalesce("rows", lit(1)).alias("group_size"),
        (canonical["row"] == col("rank.row")).alias("kept"),
        "text_sha256",
        "rank.row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that ``exact_duplicate_groups`` marks as kept, with all columns."""
    groups = exact_duplicate_groups(docs)
    return repeat_rows(
        docs, row_key("text"), groups.withColumn("copies", groups.kept.cast("int"))
    )


def _find_collision_free_width(chunks: DataFrame, widths: Sequence[int]) -> int:
    """Return the first digest prefix width at which no distinct chunks collide."""
    digests = store(chunks.distinct().select(_digest(col("chunk")).alias("digest")))
    for width in widths:
        prefix_counts = digests.groupBy(substring("digest", 1, width)).count()
        if prefix_counts.filter(col("count") > 1).count() == 0:
            return width
    raise ValueError(
        f"different chunks share an identifier even at {max(widths)} bytes"
    )


def _digest(chunk: Column) -> Column:
    return unhex(sha2(chunk, 256))


def _bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once per row, however often ``func`` references it in array functions."""
    return transform(array(expr), lambda value: func(value))[0]
