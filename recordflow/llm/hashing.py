"""Fingerprints of all parts of a text at once, for numpy.

``Spans`` keeps running sums of a polynomial hash modulo 2^64. Any part's hash
then takes one subtraction, whatever its length, and depends on its content
alone, so tasks agree on it without talking to each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

FACTOR = 0x9E3779B97F4A7C15
BLANK = np.isin(np.arange(256), np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that close ones end up far apart."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Powers:
    """Powers of the factor and of its inverse, kept for the next chunk."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def reach(self, n: int) -> Powers:
        if len(self.up) < n:
            size = max(n, 1 << 20)
            self.up = np.cumprod(np.full(size, FACTOR, np.uint64))
            self.down = np.cumprod(np.full(size, pow(FACTOR, -1, 1 << 64), np.uint64))
        return self


class Spans:
    def __init__(self, values: np.ndarray, powers: Powers):
        self.powers = powers.reach(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers.up[: len(values)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hashes of ``values[start:stop]`` for arrays of bounds."""
        return mix((self.sums[stop] - self.sums[start]) * self.powers.down[start])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all parts of one length."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.powers.down[:n]) if n > 0 else np.zeros(0, np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column without nulls, end to end, and where
    each text starts, with the end last."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    content = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return content[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word in ``text_bytes``, and each text's first word."""
    inside = ~BLANK[data]
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    before[edges] = False
    after[edges - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, bounds)
