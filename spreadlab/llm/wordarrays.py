"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

A word is a maximal run of characters other than space and U+0009-U+000D.  The
functions work on the byte buffer of an Arrow string column, so a batch of
texts is split and hashed without a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from spreadlab.workers import return_freed_memory

# Texts are handled in chunks of about this many bytes, which bounds memory.
# One longer text forms a chunk of its own.
CHUNK_BYTES = 250_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, CHUNK_BYTES)
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if n <= CHUNK_BYTES:
            _powers[base] = have
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class TextBytes:
    """The bytes of a chunk of texts; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        self.bounds = bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the bytes flagged fall in each text."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


class Words:
    """Word bounds and hashes of a chunk; the words of text i have the indexes
    ``first[i]`` to ``first[i + 1] - 1``."""

    def __init__(self, texts: TextBytes, lower: bool = False):
        data, bounds = texts.data, texts.bounds
        inside = ~_SPACE[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[bounds] = True
        before = np.concatenate(([False], inside[:-1])) if len(data) else inside
        after = np.concatenate((inside[1:], [False])) if len(data) else inside
        self.start = np.flatnonzero(inside & (~before | edge[:-1]))
        self.end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.first = np.searchsorted(self.start, bounds)
        values = (_LOWER_VALUES if lower else _BYTE_VALUES)[data]
        values *= _power_table(_BASE, len(data))[: len(data)]
        running = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)))
        raw = (running[self.end] - running[self.start]) * _power_table(_INVERSE, len(data) + 1)[self.start]
        self.hash = mix(raw + (self.end - self.start).astype(np.uint64))

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int, first: int = 0, end: int | None = None) -> np.ndarray:
        """A hash for the ``size`` words from each word on, over all words or those
        from ``first`` to ``end - 1``.  Windows that run past the end of their text
        are in the array too; callers leave the last ``size - 1`` of each text out."""
        words = self.hash[first:end]
        n = max(0, len(words) - size + 1)
        out = np.zeros(n, dtype=np.uint64)
        for k in range(size):
            out = mix(out * np.uint64(3) + words[k: k + n])
        return out


def text_chunks(column: pa.Array) -> Iterator[TextBytes]:
    """The texts of an Arrow string column in order, in chunks.  Null texts count
    as empty."""
    return_freed_memory()
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    buffers = column.buffers()
    bounds = np.frombuffer(buffers[1], dtype=np.int64)[column.offset: column.offset + n + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = int(np.searchsorted(bounds, bounds[at] + CHUNK_BYTES, side="right")) - 1
        to = min(n, max(to, at + 1))
        yield TextBytes(data[bounds[at]: bounds[to]], bounds[at: to + 1] - bounds[at])
        at = to
