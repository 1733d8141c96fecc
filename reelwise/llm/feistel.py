"""A keyed pseudorandom permutation of ``range(size)`` that tasks can evaluate independently."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from reelwise.llm.arrays import mix64


@dataclass(frozen=True)
class FeistelPermutation:
    """An eight-round Feistel network with cycle-walking (Black and Rogaway, 2002).

    The network permutes a domain smaller than four times ``size``. It is reapplied to out-of-range
    results until they are in range, which yields a permutation of exactly ``range(size)``.
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._network(self._stage_keys()))

    def backward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._network(self._stage_keys()[::-1]))

    def _stage_keys(self) -> np.ndarray:
        return np.frombuffer(hashlib.sha512(self.key.encode()).digest(), "<u8")

    def _network(self, round_keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1

        def apply_rounds(indices: np.ndarray) -> np.ndarray:
            left, right = indices >> half_bits, indices & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right ^ round_key) & mask)
            return (right << half_bits) | left

        return apply_rounds

    def _walk(
        self, indices: np.ndarray, network: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        result = np.array(indices).astype(np.uint64)
        if (result >= self.size).any():
            raise ValueError(f"only the numbers below {self.size} are permuted")
        pending = np.arange(len(result))
        while len(pending):
            result[pending] = network(result[pending])
            pending = pending[result[pending] >= self.size]
        return result.astype(np.int64)
