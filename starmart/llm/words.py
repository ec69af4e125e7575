"""Words of many texts at once, as numpy arrays.

A batch of texts is one array of UTF-8 bytes. Words are runs of bytes that a
table of 256 flags allows, and every word gets a 64-bit hash: a polynomial over
its bytes, read from prefix sums. Upper-case ASCII letters count as lower-case.
Two different words or word groups share a hash about once in 10^16 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one numpy pass takes; longer texts go alone.
CHUNK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes of words that white space ends.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass
class Words:
    """Words of consecutive texts; those of text i are bounds[i] to bounds[i + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    hash: np.ndarray

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of k words of one text."""
        n = len(self.start) - k + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        owner = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        first = np.flatnonzero(owner[:n] == owner[k - 1 :])
        value = np.zeros(n, np.uint64)
        for i in range(k):
            value = value * np.uint64(_BASE) + self.hash[i : i + n]
        return first, mixed(value[first])

    def text(self, first: int, last: int) -> str:
        """Words first to last (exclusive), lower-cased and joined by a space."""
        return " ".join(self.data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(self.start[first:last], self.end[first:last])).translate(_LOWER)


_LOWER = {c: c + 32 for c in range(0x41, 0x5B)}


def mixed(value: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values; no two values become one."""
    value = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(32))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    value = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    value[0x41:0x5B] = value[0x61:0x7B]
    return value


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    value = np.full(size, base, np.uint64)
    value[0] = 1
    return np.multiply.accumulate(value)


def chunks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about CHUNK_BYTES with the index of their first text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes)
    first = 0
    while first < len(texts):
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + CHUNK_BYTES, "right")))
        yield first, texts.slice(first, last - first)
        first = last


def words(texts: pa.Array, allowed: np.ndarray) -> Words:
    """The words of ``texts`` (null: none), made of the bytes that ``allowed`` flags."""
    joined = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    raw = joined.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(data, none, none, np.zeros(len(texts) + 1, np.int64), np.empty(0, np.uint64))
    inside = allowed[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    before[edges] = False
    after[edges - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    size = 1 << max(21, int(len(data)).bit_length())
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_byte_values()[data] * _powers(size, _BASE)[: len(data)])))
    value = (sums[end] - sums[start]) * _powers(size, _INVERSE)[start] + (end - start).astype(np.uint64)
    return Words(data, start, end, np.searchsorted(start, offsets), mixed(value))
