"""A keyed permutation of 0 .. size - 1 that any task can evaluate without a lookup table."""

import hashlib
from dataclasses import dataclass

import numpy as np

from patchfirst.llm.hashing import splitmix64

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network over the next power of four, restricted to ``size`` by cycle-walking.

    Out-of-range values are re-encrypted until they are in range, which takes fewer than four
    steps on average (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
    """

    size: int
    key: str

    def __call__(self, indices: np.ndarray) -> np.ndarray:
        if len(indices) and not 0 <= indices.min() <= indices.max() < self.size:
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} are permuted")
        values = indices.astype(np.uint64)
        pending = np.arange(len(indices))
        while len(pending):
            values[pending] = self._encipher(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        key_schedule = hashlib.shake_128(self.key.encode()).digest(8 * _FEISTEL_ROUNDS)
        for subkey in np.frombuffer(key_schedule, "<u8"):
            left, right = right, left ^ (splitmix64(right ^ subkey) & mask)
        return left << half_bits | right
