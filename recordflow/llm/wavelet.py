"""A wavelet matrix: a token sequence as one bit plane per bit of an id.

Each plane holds one bit of every token, and the next plane lists the tokens
with a zero first, then those with a one, in their old order. Counting bits in
a plane (rank) therefore follows a token down the planes, and finding the k-th
bit (select) leads back up. The sequence needs no second copy.
"""

from __future__ import annotations

import numpy as np

#: Bytes between two stored bit counts of a plane.
BLOCK = 64


class WaveletMatrix:
    def __init__(self, length: int, planes: list[bytes]):
        self.length = length
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.counts, self.zeros = [], []
        for plane in self.planes:
            ones = np.bitwise_count(plane)
            per_block = np.add.reduceat(ones, np.arange(0, len(ones), BLOCK), dtype=np.int64) if len(ones) else np.zeros(0, np.int64)
            self.counts.append(np.concatenate([[0], np.cumsum(per_block)]))
            self.zeros.append(length - int(self.counts[-1][-1]))

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = int(ids.max()).bit_length() if len(ids) else 0
        current = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes = []
        for bit in reversed(range(bits)):
            ones = (current >> current.dtype.type(bit)) & current.dtype.type(1) == 1
            planes.append(np.packbits(ones).tobytes())
            # Much faster than a mask as the index, where bits look random.
            current = np.concatenate([np.compress(~ones, current), np.compress(ones, current)])
        return cls(len(ids), planes)

    def _ones(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level], count=self.length).view(bool)

    def _rank(self, level: int, stop: int) -> int:
        """Ones among the first ``stop`` bits of a plane."""
        block = stop // (8 * BLOCK)
        rest = np.unpackbits(self.planes[level][block * BLOCK : -(-stop // 8)], count=stop - block * 8 * BLOCK)
        return int(self.counts[level][block]) + int(np.count_nonzero(rest))

    def _select(self, level: int, bit: int, k: int) -> int:
        """Position of the ``k``-th (from 0) ``bit`` of a plane."""
        starts = np.arange(len(self.counts[level])) * 8 * BLOCK
        before = self.counts[level] if bit else starts - self.counts[level]
        block = int(np.searchsorted(before[:-1], k, side="right")) - 1
        start = block * 8 * BLOCK
        inside = np.unpackbits(self.planes[level][block * BLOCK : (block + 1) * BLOCK], count=min(8 * BLOCK, self.length - start))
        return start + int(np.flatnonzero(inside == bit)[k - int(before[block])])

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        """Where the last plane's order lists ``token`` from [start, stop)."""
        if token < 0 or token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            ones = self._rank(level, start), self._rank(level, stop)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, stop = self.zeros[level] + ones[0], self.zeros[level] + ones[1]
            else:
                start, stop = start - ones[0], stop - ones[1]
        return start, stop

    def access(self, at: int) -> int:
        """The token at a position."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        token = 0
        for level in range(len(self.planes)):
            ones = self._rank(level, at)
            bit = self._rank(level, at + 1) - ones
            at = self.zeros[level] + ones if bit else at - ones
            token = token << 1 | bit
        return token

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often a token occurs in [start, stop)."""
        low, high = self._range(token, start, self.length if stop is None else stop)
        return high - low

    def find(self, token: int, k: int) -> int:
        """Position of the ``k``-th (from 0) occurrence of a token."""
        low, high = self._range(token, 0, self.length)
        if not 0 <= k < high - low:
            raise IndexError(k)
        at = low + k
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, bit, at - self.zeros[level] if bit else at)
        return at

    def tokens(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane up."""
        current = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            ones = self._ones(level)
            above = np.empty_like(current)
            above[np.flatnonzero(~ones)] = current[: self.zeros[level]]
            above[np.flatnonzero(ones)] = current[self.zeros[level] :] | current.dtype.type(1 << (len(self.planes) - 1 - level))
            current = above
        return current.astype(np.uint32, copy=False)
