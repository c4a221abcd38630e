"""Hashes of all windows and words of a text at once, with numpy.

A text's bytes are mapped to random 64-bit numbers and summed with powers of an odd base,
modulo 2^64. The hash of any stretch then follows from two prefix sums, so hashing every
stretch of interest costs a few operations a byte.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(0, 2**64, 256, np.uint64, endpoint=False) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Tables:
    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, count: int) -> None:
        if len(cls.up) < count:
            cls.up, cls.down = _powers(_BASE, 2 * count), _powers(_INVERSE, 2 * count)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that any part of the result is uniform."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Stretches:
    """Hashes of stretches of one byte string."""

    def __init__(self, data: bytes):
        self.data = np.frombuffer(data, np.uint8)
        _Tables.reach(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[self.data] * _Tables.up[:len(data)], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * _Tables.down[start])

    def every(self, width: int) -> np.ndarray:
        """The hash of each window of ``width`` bytes, by its start."""
        count = len(self.data) - width + 1
        return mixed((self.sums[width:] - self.sums[:count]) * _Tables.down[:count])

    def words(self) -> np.ndarray:
        """The hash of each word, in order."""
        inside = np.concatenate([[False], ~WHITE_SPACE[self.data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        return self.hash(edges[::2], edges[1::2])


def shingles(text: str, size: int = 5) -> np.ndarray:
    """The distinct hashes of all runs of ``size`` words, sorted.

    A text of fewer words, but at least one, is a single shorter shingle.
    """
    words = Stretches(text.encode()).words()
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = mixed(out * np.uint64(3) + words[k:len(out) + k])
    return np.unique(out)
