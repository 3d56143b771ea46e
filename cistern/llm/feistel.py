"""A keyed permutation of an integer range of any size, computed on demand."""

import hashlib
from collections.abc import Callable

import numpy as np

from cistern.llm.arrays import mix64

ROUNDS = 8


class FeistelPermutation:
    """A pseudorandom bijection of ``range(size)``, suitable for shuffling but not cryptography.

    A Feistel network permutes integers of an even bit width. It is reapplied to out-of-range
    results until they fall in range (cycle walking; Black and Rogaway, 2002), which takes at most
    four passes on average.
    """

    def __init__(self, size: int, key: str) -> None:
        self._size = size
        self._half_bits = (max(size - 1, 1).bit_length() + 1) // 2
        self._mask = (1 << self._half_bits) - 1
        self._keys = np.frombuffer(
            hashlib.shake_128(key.encode()).digest(8 * ROUNDS), "<u8"
        )

    def apply(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, lambda values: self._network(values, self._keys))

    def invert(self, indices: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(
            indices, lambda values: self._network(values, self._keys[::-1])
        )

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right + key) & self._mask)
        return right << self._half_bits | left

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if np.any(values >= self._size):
            raise ValueError(f"Only numbers from 0 to {self._size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)
