"""N-gram language model scoring with deleted interpolation smoothing (Jelinek and Mercer, 1980).

Starting from the uniform distribution, each order interpolates its maximum-likelihood estimate
with the lower-order model::

    P_n(word | context) = w * count(context, word) / count(context) + (1 - w) * P_n-1(word)

The weight w depends on the context count, bucketed by powers of two. It is fitted by
expectation-maximisation (EM) on a held-out ("deleted") split of the training texts, using counts
from the remaining ("retained") split. Scoring then uses the counts from both splits.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    lit,
    xxhash64,
)

from reelwise.llm.arrays import Ragged
from reelwise.llm.ngram_counts import (
    BLOCK_BYTES,
    Block,
    count_ngrams,
    count_dtype,
    build_token_blocks,
)
from reelwise.llm.text import text_or_empty
from reelwise.session import eager_shuffle_cleanup

ORDER = 3
# One in every N training texts is held out to fit the interpolation weights.
DELETE_ONE_IN = 10

_NUM_BUCKETS = 64
# Histogram bins per doubling of the likelihood ratio of held-out tokens.
_RATIO_STEPS = 16
_EM_STEPS = 2000
_MAX_TASKS = 200_003


@dataclass(frozen=True)
class ScoredCorpus:
    """Document scores, and the interpolation weights per order (from 1) and context bucket."""

    scores: DataFrame
    weights: list[np.ndarray]


@dataclass(frozen=True)
class _CountSource:
    """The n-gram count column to read, and the size of the split it was computed from."""

    column: str
    dtype: np.dtype
    documents: int
    tokens: int
    types: int

    def per_token(
        self, block: Block, block_counts: pa.Table, max_order: int
    ) -> Iterator[tuple]:
        """Yield the per-token n-gram counts and context counts for each order."""
        context_counts = np.full(len(block.tokens.values), self.tokens, self.dtype)
        for order in range(1, max_order + 1):
            order_rows = block_counts.filter(
                block_counts["order"].to_numpy() == order
            ).sort_by("owner")
            counts = Ragged.from_binary(order_rows[self.column], self.dtype).values[
                block.ngrams(order)[1]
            ]
            yield counts, context_counts
            # Every word is followed by a token, so an n-gram's count is also its count as a context.
            context_counts = np.roll(counts, 1)
            context_counts[block.tokens.bounds[:-1]] = self.documents


def score_documents(
    docs: DataFrame,
    is_train: Column,
    order: int = ORDER,
    delete_one_in: int = DELETE_ONE_IN,
    block_bytes: int = BLOCK_BYTES,
) -> ScoredCorpus:
    """Train on the documents where ``is_train`` is true, then score all documents.

    The scores have one row per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, and the log10 probability of the text under an
    add-one unigram baseline (``base_score``) and under the model (``score``). Tokens are the
    lower-cased words plus one end token; all out-of-vocabulary words share one additional type.

    A null or empty text consists of the end token only, and long texts are not truncated.
    Duplicate rows are each counted and scored, and null ids are kept. With no training documents,
    every score is 0. Other columns are ignored, and empty input produces no rows.
    """
    if order < 1 or delete_one_in < 2:
        raise ValueError("need order >= 1 and delete_one_in >= 2")
    is_train = coalesce(is_train, lit(False))
    # Split by text hash: duplicates leaking across splits would inflate the higher-order weights.
    is_deleted = is_train & (xxhash64(text_or_empty()) % delete_one_in == 0)
    split_flags = [is_train.alias("trains"), is_deleted.alias("deleted")]
    texts = docs.select(col("doc_id").cast("long"), text_or_empty(), *split_flags)
    blocks = build_token_blocks(texts, block_bytes)

    doc_lengths = blocks.select("deleted", inline(arrays_zip("trains", "lengths")))
    split_sizes = doc_lengths.groupBy("deleted", "trains")
    split_sizes = split_sizes.agg(
        count("*").alias("documents"), F.sum("lengths").alias("tokens")
    ).collect()
    num_tokens = sum(split.tokens for split in split_sizes)
    ngram_counts = [count_ngrams(blocks, n, num_tokens) for n in range(1, order + 1)]
    vocab_size = ngram_counts[0].agg(F.sum("types")).first()[0] or 0

    def build_count_source(column: str, splits: list) -> _CountSource:
        totals = sum(split.documents for split in splits), sum(
            split.tokens for split in splits
        )
        return _CountSource(column, count_dtype(num_tokens), *totals, vocab_size)

    retained = build_count_source(
        "retained",
        [split for split in split_sizes if split.trains and not split.deleted],
    )
    weights: list[np.ndarray] = []
    for n in range(1, order + 1):
        held_out_counts = [counts.filter("deleted") for counts in ngram_counts[:n]]
        weights = [
            *weights,
            _fit_next_order_weights(
                blocks.filter("deleted"), held_out_counts, retained, weights
            ),
        ]
    total = build_count_source(
        "total", [split for split in split_sizes if split.trains]
    )
    return ScoredCorpus(_score_blocks(blocks, ngram_counts, total, weights), weights)


def fit_interpolation_weights(
    buckets: np.ndarray, ratios: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit the interpolation weight of each context bucket by expectation-maximisation.

    The inputs form a histogram: ``token_counts[i]`` held-out tokens in ``buckets[i]`` were
    ``ratios[i]`` times as likely under the higher order. A pseudocount of one per mixture
    component keeps weights within (0, 1). Empty buckets are interpolated from their neighbours,
    and bucket 0 (unseen contexts) gets weight 0.
    """
    bucket_totals = np.bincount(buckets, token_counts, _NUM_BUCKETS)
    weights = np.full(_NUM_BUCKETS, 0.5)
    for _ in range(_EM_STEPS):
        weighted_ratios = weights[buckets] * ratios
        posterior = weighted_ratios / (weighted_ratios + 1 - weights[buckets])
        expected_counts = np.bincount(buckets, token_counts * posterior, _NUM_BUCKETS)
        prev_weights = weights
        weights = (expected_counts + 1) / (bucket_totals + 2)
        if np.abs(weights - prev_weights).max() < 1e-7:
            break
    if bucket_totals.any():
        weights = np.interp(
            np.arange(_NUM_BUCKETS),
            np.flatnonzero(bucket_totals),
            weights[bucket_totals > 0],
        )
    weights[0] = 0
    return weights


def _context_bucket(context_counts: np.ndarray) -> np.ndarray:
    """Return the bucket index of each context count, which is its bit length."""
    return np.frexp(context_counts)[1]


def _interpolate(
    lower_prob, counts: np.ndarray, context_counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return lower_prob + weights[_context_bucket(context_counts)] * (
        counts / np.maximum(context_counts, 1) - lower_prob
    )


def _fit_next_order_weights(
    blocks: DataFrame,
    ngram_counts: list[DataFrame],
    retained: _CountSource,
    fitted_weights: list[np.ndarray],
) -> np.ndarray:
    """Fit the next order's weights from a histogram whose size is independent of the corpus."""

    def build_histogram(row: pa.Table, block_counts: pa.Table) -> pa.Table:
        counts_by_order = retained.per_token(
            Block.read(row), block_counts, len(fitted_weights) + 1
        )
        lower_prob = 1 / (retained.types + 1)
        for weights in fitted_weights:
            lower_prob = _interpolate(lower_prob, *next(counts_by_order), weights)
        counts, context_counts = next(counts_by_order)
        with np.errstate(divide="ignore"):
            ratio_bins = np.rint(
                _RATIO_STEPS
                * np.log2(counts / np.maximum(context_counts, 1) / lower_prob)
            )
        binned = pa.table(
            {
                "bucket": _context_bucket(context_counts),
                "ratio": np.exp2(ratio_bins / _RATIO_STEPS),
            }
        )
        grouped = binned.filter(context_counts > 0).group_by(
            binned.column_names, use_threads=False
        )
        return grouped.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "tokens"}
        )

    schema = "bucket int, ratio double, tokens long"
    block_histograms = _map_blocks_with_counts(
        blocks, ngram_counts, retained, build_histogram, schema
    )
    with eager_shuffle_cleanup(blocks.sparkSession):
        histogram = block_histograms.groupBy("bucket", "ratio").sum("tokens").toArrow()
    histogram = histogram.sort_by([("bucket", "ascending"), ("ratio", "ascending")])
    return fit_interpolation_weights(
        *(column.to_numpy() for column in histogram.columns)
    )


def _score_blocks(
    blocks: DataFrame,
    ngram_counts: list[DataFrame],
    total: _CountSource,
    fitted_weights: list[np.ndarray],
) -> DataFrame:
    def score_block(row: pa.Table, block_counts: pa.Table) -> pa.Table:
        block = Block.read(row)
        probability = 1 / (total.types + 1)
        unigram_counts = None
        for weights, order_counts in zip(
            fitted_weights, total.per_token(block, block_counts, len(fitted_weights))
        ):
            probability = _interpolate(probability, *order_counts, weights)
            unigram_counts = (
                order_counts[0] if unigram_counts is None else unigram_counts
            )
        add_one_prob = (unigram_counts + 1.0) / (total.tokens + total.types + 1)
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "held_out": ~block.trains,
                "n_tokens": block.tokens.lengths,
                "n_known": block.tokens.sums(unigram_counts > 0).astype(np.int64),
                "train_tokens": np.full(len(block.tokens), total.tokens),
                "base_score": block.tokens.sums(np.log10(add_one_prob)),
                "score": block.tokens.sums(np.log10(probability)),
            }
        )

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double"
    )
    return _map_blocks_with_counts(blocks, ngram_counts, total, score_block, schema)


def _map_blocks_with_counts(
    blocks: DataFrame,
    ngram_counts: list[DataFrame],
    count_source: _CountSource,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each block with its n-gram counts and apply ``func``, partitioning round-robin."""
    counts = reduce(DataFrame.union, ngram_counts).select(
        "block", "order", "owner", count_source.column
    )
    num_partitions = min((blocks.agg(F.max("block")).first()[0] or 0) + 1, _MAX_TASKS)
    blocks, counts = (
        df.repartitionById(num_partitions, "block") for df in (blocks, counts)
    )
    return (
        blocks.groupBy("block")
        .cogroup(counts.groupBy("block"))
        .applyInArrow(func, schema)
    )
