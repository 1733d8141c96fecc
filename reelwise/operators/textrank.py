"""TextRank over a per-item word co-occurrence graph (Mihalcea and Tarau, 2004).

Edges never span items, so the iteration needs no shuffle. Each task packs the graphs of many items
into NumPy arrays and updates them together with vectorised operations.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from reelwise.functions.parsing import evaluate_once

WINDOW = 5
DAMPING = 0.85
BASE_SCORE = 0.15
TOLERANCE = 0.001
MAX_ITERATIONS = 200

# Approximate number of words processed at a time, sized to keep the arrays in the CPU cache.
_WORDS_PER_SLICE = 8_192


def build_cooccurrence_edges(words_df: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return each item's distinct pairs of different words that co-occur in a sliding window."""

    def build_edge(left: Column, right: Column) -> Column:
        edge = struct(
            least(left, right).alias("word_a"), greatest(left, right).alias("word_b")
        )
        return when(left != right, edge)

    def build_edges_at_offset(offset: Column) -> Column:
        return zip_with(
            "words", F.slice("words", offset + 1, size("words")), build_edge
        )

    def differs_from_previous(edge: Column, index: Column) -> Column:
        return ~edge.eqNullSafe(get("links", index - 1))

    # Sort so that duplicates are adjacent; array_distinct would compare every pair of structs.
    edges = sort_array(
        flatten(transform(lit(list(range(1, window))), build_edges_at_offset))
    )
    return (
        words_df.select("item_id", evaluate_once(edges).alias("links"))
        .select("item_id", inline_outer(F.filter("links", differs_from_previous)))
        .dropna(subset="word_a")
    )


def rank_words(
    words_df: DataFrame,
    window: int = WINDOW,
    max_iterations: int = MAX_ITERATIONS,
    self_weighted: bool = False,
) -> DataFrame:
    """Return the TextRank ``score`` and iteration count for each item's distinct words.

    With ``self_weighted``, a word's edges scale its own previous score instead of propagating its
    neighbours' scores. Scores of highly connected words then diverge, so use few iterations.
    """
    score_batches = partial(
        _score_batches,
        window=window,
        max_iterations=max_iterations,
        self_weighted=self_weighted,
    )
    return words_df.select("item_id", "words").mapInArrow(
        score_batches, "item_id bigint, word string, score double, rounds int"
    )


class _WordGraphs(NamedTuple):
    """Graphs with one node per (item, word), grouped by item, and deduplicated undirected edges."""

    item_id: pa.Array
    word: pa.Array
    row: np.ndarray
    first: np.ndarray
    second: np.ndarray


def _score_batches(
    batches: Iterator[pa.RecordBatch],
    window: int,
    max_iterations: int,
    self_weighted: bool,
) -> Iterator[pa.RecordBatch]:
    for graphs in _build_graphs(batches, window):
        scores, iterations = _iterate_until_converged(
            graphs, max_iterations, self_weighted
        )
        yield pa.record_batch(
            {
                "item_id": graphs.item_id,
                "word": graphs.word,
                "score": scores,
                "rounds": iterations,
            }
        )


def _build_graphs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[_WordGraphs]:
    for batch in batches:
        lengths = batch["words"].value_lengths().fill_null(0).to_numpy()
        boundaries = np.flatnonzero(np.diff(np.cumsum(lengths) // _WORDS_PER_SLICE)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            if lengths[start:end].any():
                yield _build_slice_graphs(
                    batch.slice(start, end - start), lengths[start:end], window
                )


def _build_slice_graphs(
    items: pa.RecordBatch, lengths: np.ndarray, window: int
) -> _WordGraphs:
    tokens = items["words"].flatten()
    token_rows = np.repeat(np.arange(len(items)), lengths)
    node_keys = token_rows * len(tokens) + tokens.dictionary_encode().indices.to_numpy()
    _, first_indices, inverse_indices = np.unique(
        node_keys, return_index=True, return_inverse=True
    )
    # Number nodes by first occurrence so an item's sums do not depend on the rest of the slice.
    node_positions = np.sort(first_indices)
    node_ids = np.searchsorted(node_positions, first_indices)[inverse_indices]

    edge_keys = []
    for offset in range(1, window):
        a, b = node_ids[:-offset], node_ids[offset:]
        is_edge = (token_rows[:-offset] == token_rows[offset:]) & (a != b)
        edge_keys.append(
            (np.minimum(a, b) * len(node_positions) + np.maximum(a, b))[is_edge]
        )
    edge_keys = np.sort(np.concatenate(edge_keys))
    first, second = np.divmod(
        edge_keys[np.diff(edge_keys, prepend=-1) > 0], len(node_positions)
    )
    node_rows = token_rows[node_positions]
    return _WordGraphs(
        items["item_id"].take(node_rows),
        tokens.take(node_positions),
        node_rows,
        first,
        second,
    )


def _iterate_until_converged(
    graphs: _WordGraphs, max_iterations: int, self_weighted: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Run up to ``max_iterations`` updates, freezing each item's scores once it converges."""
    num_nodes = len(graphs.row)
    source = np.concatenate([graphs.first, graphs.second])
    target = np.concatenate([graphs.second, graphs.first])
    degree = np.maximum(np.bincount(source, minlength=num_nodes), 1)
    _, item_offsets, item_indices = np.unique(
        graphs.row, return_index=True, return_inverse=True
    )

    scores = np.zeros(num_nodes)
    iterations = np.zeros(len(item_offsets), dtype=np.int32)
    is_active = np.ones(len(item_offsets), dtype=bool)
    for _ in range(max_iterations):
        contributions = (1.0 if self_weighted else scores) / degree
        incoming = np.bincount(target, contributions.take(source), num_nodes)
        new_scores = BASE_SCORE + DAMPING * (
            incoming * scores if self_weighted else incoming
        )
        max_delta = np.maximum.reduceat(np.abs(new_scores - scores), item_offsets)
        scores = np.where(is_active[item_indices], new_scores, scores)
        iterations += is_active
        is_active &= max_delta > TOLERANCE
        if not is_active.any():
            break
    return scores, iterations[item_indices]
