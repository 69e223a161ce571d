"""Polynomial hashes of all substrings of a byte or number sequence.

With a random value for each symbol and an odd base ``b``, the sum of
``value[i] * b**i`` modulo 2**64 over a range, divided by ``b`` to the power
of the range's start, depends on the symbols alone (Rabin-Karp).  Prefix sums
give it for any range at once.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finalizer of SplitMix64)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Two random values for each byte, for two independent hashes.
BYTE_VALUES, SECOND_BYTE_VALUES = mixed(np.arange(1, 513, dtype=np.uint64) * np.uint64(_BASE)).reshape(2, 256)


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """``base**0`` to ``base**(n - 1)``; lengths are rounded up, so that few are kept."""
    return _powers(base, 1 << max(10, (n - 1).bit_length()))[:n]


class Substrings:
    """Hashes of ranges of ``values``, the symbols' random values."""

    def __init__(self, values: np.ndarray) -> None:
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers(len(values) + 1)[:-1], out=self.sums[1:])
        self.shift = powers(len(values) + 1, _INVERSE)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.shift[start]

    def all_of_length(self, n: int) -> np.ndarray:
        """Of every range of ``n`` symbols, by its start."""
        count = max(0, len(self.sums) - n)
        return (self.sums[n:] - self.sums[:count]) * self.shift[:count]


def names(hashes: Iterable[np.ndarray]) -> np.ndarray:
    """The strings' names: a row of evenly spread numbers for each hash."""
    return np.stack([mixed(h) for h in hashes])


def joined(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each followed by a line feed, and each
    text's start and end; null is empty."""
    parts = [b"" if t is None else t for t in texts.cast(pa.large_binary()).to_pylist()]
    data = np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)
    ends = np.cumsum([len(p) + 1 for p in parts], dtype=np.int64) - 1
    return data, ends - np.array([len(p) for p in parts], dtype=np.int64), ends
