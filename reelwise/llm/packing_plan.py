"""Histogram-based bin packing of chunk lengths into windows (Krell et al., 2021).

Lengths are small integers, and ``histogram[n]`` is the number of chunks of length n. The last
index is the window size. Time and memory depend on the window size, not on the counts.
"""

from collections import Counter, defaultdict

import numpy as np

# ({chunk length: chunks per window}, number of windows packed with this pattern)
Pattern = tuple[dict[int, int], int]


def plan_windows(histogram: np.ndarray) -> list[Pattern]:
    """Return packing patterns that together cover exactly the chunks in the histogram."""
    combinations = enumerate_full_combinations(len(histogram) - 1)
    repeats = np.rint(solve_repeat_counts(combinations, histogram)).astype(np.int64)
    remaining = histogram.tolist()
    patterns = []
    for index in sorted(np.flatnonzero(repeats), key=lambda i: -repeats[i]):
        chunk_counts = Counter(
            length for length in combinations[index].tolist() if length
        )
        num_windows = min(
            int(repeats[index]),
            *(remaining[length] // n for length, n in chunk_counts.items()),
        )
        for length, n in chunk_counts.items():
            remaining[length] -= n * num_windows
        if num_windows:
            patterns.append((dict(chunk_counts), num_windows))
    return patterns + _best_fit_decreasing(remaining)


def enumerate_full_combinations(window: int) -> np.ndarray:
    """Return all combinations of up to three lengths that sum to ``window``; 0 is an empty slot."""
    return np.array(
        [
            (shortest, middle, window - shortest - middle)
            for shortest in range(window // 3 + 1)
            for middle in range(shortest, (window - shortest) // 2 + 1)
        ]
    )


def solve_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit each combination's repeat count to the histogram by non-negative least squares (NNLS).

    Uses the Lawson-Hanson active-set method. It selects no more combinations than there are
    lengths, so rounding the counts introduces little error.
    """
    scale = max(histogram.max(), 1)
    target = histogram / scale
    active = np.zeros(0, np.int64)
    counts = np.zeros(0)
    matrix = np.zeros((0, len(histogram)))
    for _ in range(10 * len(histogram)):
        residual = target - counts @ matrix
        gains = residual[combinations].sum(axis=1)
        best = gains.argmax()
        if gains[best] < 1e-9:
            break
        chunk_counts = np.bincount(
            combinations[best], combinations[best] > 0, len(histogram)
        )
        active = np.append(active, best)
        counts = np.append(counts, 0.0)
        matrix = np.vstack([matrix, chunk_counts])
        while (
            (unconstrained := np.linalg.solve(matrix @ matrix.T, matrix @ target)) < 0
        ).any():
            is_negative = unconstrained < 0
            counts += (
                counts[is_negative] / (counts - unconstrained)[is_negative]
            ).min() * (unconstrained - counts)
            keep_mask = (counts > 1e-13) | ~is_negative
            active = active[keep_mask]
            counts = counts[keep_mask]
            matrix = matrix[keep_mask]
        counts = unconstrained
    return np.bincount(active, counts * scale, len(combinations))


def _best_fit_decreasing(histogram: list[int]) -> list[Pattern]:
    """Pack chunks, longest first, into the tightest fit. Identical windows are updated in bulk."""
    window = len(histogram) - 1
    by_capacity: dict[int, list[Pattern]] = defaultdict(list)
    for length in range(window, 0, -1):
        remaining = histogram[length]
        while remaining:
            capacity = next(
                (
                    capacity
                    for capacity in range(length, window)
                    if by_capacity[capacity]
                ),
                window,
            )
            chunk_counts, num_windows = (
                by_capacity[capacity].pop() if capacity < window else ({}, remaining)
            )
            per_window = min(capacity // length, remaining)
            num_filled = min(num_windows, remaining // per_window)
            by_capacity[capacity - per_window * length].append(
                (chunk_counts | {length: per_window}, num_filled)
            )
            if chunk_counts and num_filled < num_windows:
                by_capacity[capacity].append((chunk_counts, num_windows - num_filled))
            remaining -= per_window * num_filled
    return [
        pattern for capacity in sorted(by_capacity) for pattern in by_capacity[capacity]
    ]
