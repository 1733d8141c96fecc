"""Vectorized conversions between Arrow columns and flat NumPy arrays for use inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa

T = TypeVar("T")


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8
    ) -> "Ragged":
        """View a string or binary column without nulls as a ragged array of ``dtype``."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> "Ragged":
        lengths = self.lengths[rows]
        return Ragged(
            self.values[concat_ranges(self.bounds[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row, given one weight per value."""
        return np.bincount(self.row_numbers(), weights, len(self)).astype(np.float64)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_bytes_list(column: pa.Array) -> list[bytes]:
    """Convert a binary column to a list of bytes. Much faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def to_single_row_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    """Wrap ``values`` in a single-row list column."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def to_single_row_binary(values: np.ndarray) -> pa.Array:
    """Wrap the raw bytes of ``values`` in a single-row binary column."""
    return Ragged(values, np.array([0, len(values)])).to_binary()


def batch_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Batch consecutive items up to a total size of ``limit``.

    An item larger than the limit gets its own batch.
    """
    batch, batch_size = [], 0
    for item in items:
        if batch and batch_size + size_fn(item) > limit:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += size_fn(item)
    if batch:
        yield batch
