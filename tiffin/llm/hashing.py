"""Hash functions for arrays of unsigned 64-bit integers. All arithmetic is modulo 2**64."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which every input bit affects every output bit."""
    values = values + np.uint64(_GAMMA)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_FIRST)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_SECOND)
    return values ^ (values >> np.uint64(31))


class RollingHash:
    """A polynomial rolling hash over a sequence. Hashing a window takes constant time regardless of its length."""

    def __init__(self, values: np.ndarray) -> None:
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(values), base, np.uint64))

        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(values * compute_powers(_GAMMA))]
        )
        self._shift_back = compute_powers(pow(_GAMMA, -1, 2**64))

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every complete sliding window of ``length`` values."""
        n_windows = max(len(self._sums) - length, 0)
        return (self._sums[length:] - self._sums[:n_windows]) * self._shift_back[
            :n_windows
        ]

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hashes of the windows from ``starts`` (inclusive) to ``ends`` (exclusive)."""
        return (self._sums[ends] - self._sums[starts]) * self._shift_back[starts]
