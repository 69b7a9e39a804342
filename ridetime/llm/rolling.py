"""Fingerprints of byte ranges, computed for whole arrays at once.

A range's fingerprint is a polynomial over random 64-bit codes of its bytes,
modulo 2**64. Prefix sums give every range's fingerprint in constant time.
"""

from __future__ import annotations

import numpy as np

from ridetime.llm.common import mix64

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
CODES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class Fingerprints:
    """Fingerprints of the ranges of one byte array."""

    _up = _down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self._up) <= len(data):
            size = 2 * len(data) + 1
            Fingerprints._up, Fingerprints._down = _powers(BASE, size), _powers(pow(BASE, -1, 2**64), size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(CODES[data] * self._up[: len(data)], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Fingerprint of each range [start, stop)."""
        return mix64((self.sums[stops] - self.sums[starts]) * self._down[starts])

    def grams(self, width: int) -> np.ndarray:
        """Fingerprint of the ``width`` bytes from each position on."""
        count = max(0, len(self.sums) - width)
        return mix64((self.sums[width:] - self.sums[:count]) * self._down[:count])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of the ``width`` values from each position on."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return values if span == width else np.minimum(values[: len(values) - (width - span)], values[width - span:])
