"""Exact Hamming radius search over 64-bit fingerprints using tiled comparisons.

Flipping one bit changes the population count (popcount) by one, so tile pairs whose popcounts
differ by more than the radius have no matches and are pruned. The same bound holds when
fingerprints are split into parts and the absolute popcount differences are summed. Larger inputs
use more parts, which affects how many tile pairs are pruned but never which matches are found.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, explode, shiftleft, shiftrightunsigned

from reelwise.llm.arrays import run_starts
from reelwise.llm.components import contract_to_stars
from reelwise.llm.rows import long_array, store

TILE_SIZE = 2048
MAX_PARTS = 14

# Approximate cost of shuffling one fingerprint to a tile pair, measured in comparisons.
_SHUFFLE_COST = 400
# Number of tile rows compared at a time, which keeps the XOR results in the CPU cache.
_STRIP_ROWS = 64
_MAX_BUFFERED_EDGES = 1 << 20


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    parts: int | None = None,
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connectivity as all pairs within ``radius``.

    ``fingerprints`` must be materialized and have unique ``fingerprint`` values. Each task
    contracts its edges to stars, so a cluster of near-duplicates yields far fewer rows than pairs.
    """
    parts = parts or _choose_num_parts(fingerprints.count(), radius)
    # Encode the per-part popcounts as digits of one integer, in a base where deltas never carry.
    base = math.ceil(64 / parts) + radius + 1
    keyed = fingerprints.select(
        _population_counts(parts, base).alias("counts"), "fingerprint"
    )
    ordered = keyed.repartitionByRange(*keyed.columns).sortWithinPartitions(
        *keyed.columns
    )
    split_fn = partial(_split_into_tiles, tile_size)
    tiles = store(
        ordered.mapInArrow(split_fn, "counts long, tile long, members array<long>")
    )

    deltas = sorted(
        delta for delta in set(_popcount_deltas(parts, radius, base)) if delta >= 0
    )
    pairs = _candidate_tile_pairs(tiles, deltas)
    for side in ("left", "right"):
        members = tiles.select(
            col("tile").alias(f"{side}_tile"), col("members").alias(side)
        )
        pairs = pairs.join(members.hint("merge"), f"{side}_tile")
    compare_fn = partial(_compare_tiles, radius)
    return pairs.select("left", "right").mapInArrow(compare_fn, "one long, other long")


def _choose_num_parts(num_fingerprints: int, radius: int) -> int:
    def estimate_cost(parts: int) -> float:
        num_neighbours = sum(
            2**k * math.comb(parts, k) * math.comb(radius, k) for k in range(65)
        )
        effective_buckets = math.sqrt(math.pi * 64 / parts) ** parts
        return num_neighbours * (num_fingerprints / effective_buckets + _SHUFFLE_COST)

    return min(range(1, MAX_PARTS + 1), key=estimate_cost)


def _population_counts(parts: int, base: int) -> Column:
    def popcount(low: int, high: int) -> Column:
        part = shiftleft(shiftrightunsigned("fingerprint", low), 64 - (high - low))
        return bit_count(part).cast("long")

    bit_offsets = [64 * part // parts for part in range(parts + 1)]
    return sum(
        popcount(*bits) * base**digit
        for digit, bits in enumerate(pairwise(bit_offsets))
    )


def _popcount_deltas(parts: int, radius: int, base: int) -> Iterator[int]:
    """Yield every encoded popcount delta reachable by flipping up to ``radius`` bits."""
    if parts == 0:
        yield 0
        return
    for delta in range(-radius, radius + 1):
        for prefix in _popcount_deltas(parts - 1, radius - abs(delta), base):
            yield prefix * base + delta


def _candidate_tile_pairs(tiles: DataFrame, deltas: list[int]) -> DataFrame:
    """Return unique tile pairs whose popcounts differ by one of ``deltas``, with no cross join."""
    exploded = tiles.select("counts", "tile", explode(long_array(deltas)).alias("step"))
    left = exploded.select(
        (col("counts") + col("step")).alias("counts"),
        "step",
        col("tile").alias("left_tile"),
    )
    pairs = left.join(tiles.select("counts", col("tile").alias("right_tile")), "counts")
    is_canonical_order = (col("step") > 0) | (col("left_tile") <= col("right_tile"))
    return pairs.filter(is_canonical_order).select("left_tile", "right_tile")


def _split_into_tiles(
    tile_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split sorted fingerprints into tiles with equal popcounts, keyed by their first member."""
    for batch in batches:
        runs = pairwise([*run_starts(batch["counts"].to_numpy()), len(batch)])
        starts = [start for run in runs for start in range(*run, tile_size)]
        first_rows = batch.take(starts)
        members = pa.ListArray.from_arrays([*starts, len(batch)], batch["fingerprint"])
        yield pa.record_batch(
            [*first_rows.columns, members], ["counts", "tile", "members"]
        )


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def contract_edges(edges: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(contract_to_stars(np.hstack(edges))), ["one", "other"]
        )

    edges, num_buffered = [], 0
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            for pairs in _find_pairs_within_radius(
                left.values.to_numpy(), right.values.to_numpy(), radius
            ):
                edges.append(pairs)
                num_buffered += pairs.shape[1]
                if num_buffered >= _MAX_BUFFERED_EDGES:
                    yield contract_edges(edges)
                    edges, num_buffered = [], 0
    if edges:
        yield contract_edges(edges)


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    for start in range(0, len(left), _STRIP_ROWS):
        strip = left[start : start + _STRIP_ROWS]
        within_radius = (
            np.bitwise_count((strip[:, None] ^ right).view(np.uint64)) <= radius
        )
        if within_radius.any():
            left_indices, right_indices = np.nonzero(within_radius)
            yield np.stack([strip[left_indices], right[right_indices]])
