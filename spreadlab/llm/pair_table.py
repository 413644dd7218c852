"""Counts of distinct integer keys behind a minimal perfect hash.

Each key gets a slot of its own in a dense vector.  Keys are hashed into a level
with room for all of them; those alone in their place stay, the others go on to the
next, smaller level.  The slot of a key is the number of occupied places before it,
so the hash needs one bit per place.  A key that was never added is told apart by
the key stored in its slot.
"""

from __future__ import annotations

import numpy as np

from spreadlab.llm.wordarrays import mix

# Places per key of a level.
ROOM = 1.5


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level * 0x9E3779B9 + 1)) % np.uint64(size)).astype(np.int64)


class PairTable:
    """``keys`` are distinct unsigned 64-bit integers; ``slots`` finds them again."""

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        left, placed = keys, []
        while len(left):
            size = int(len(left) * ROOM) + 1
            at = _places(left, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            self.levels.append(np.packbits(alone))
            stays = alone[at]
            placed.append(left[stays][np.argsort(at[stays])])
            left = left[~stays]
        self.keys = np.concatenate(placed) if placed else np.zeros(0, np.uint64)
        self.sizes = self._sizes()

    def _sizes(self) -> list[int]:
        """Places per level, from how many keys each level was given."""
        sizes, left = [], len(self.keys)
        for bits in self.levels:
            sizes.append(int(left * ROOM) + 1)
            left -= int(np.bitwise_count(bits).sum())
        return sizes

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that the table lacks."""
        if not hasattr(self, "_before"):
            self._flags = [np.unpackbits(b, count=n).view(bool) for b, n in zip(self.levels, self.sizes)]
            counts = [np.cumsum(f, dtype=np.int32) - 1 for f in self._flags]
            starts = np.cumsum([0, *[int(c[-1]) + 1 for c in counts]])
            self._before = [c + np.int32(s) for c, s in zip(counts, starts)]
        out = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = _places(keys[open_], level, size)
            here = self._flags[level][at]
            out[open_[here]] = self._before[level][at[here]]
            open_ = open_[~here]
            if not len(open_):
                break
        found = out >= 0
        found[found] = self.keys[out[found]] == keys[found]
        return np.where(found, out, -1)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_flags", "_before")}
