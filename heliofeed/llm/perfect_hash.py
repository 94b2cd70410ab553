"""A minimal perfect hash function: n distinct keys to the numbers 0 to n - 1.

Keys are dealt to a bit array somewhat larger than their number. Those that
meet no other key keep their bit; the rest go on to the next, smaller array. A
key's number is the count of bits before its own. The function takes about four
bits per key and does not hold the keys: it gives some number for a foreign key
too, so callers compare the key stored under that number.
"""

from __future__ import annotations

import numpy as np

from heliofeed.llm.hashing import mix

#: Bits per key that is still without a number.
ROOM = 2


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) & (1 << 64) - 1)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    def __init__(self, keys: np.ndarray):
        """``keys`` must be distinct unsigned 64-bit numbers."""
        self.sizes, words = [], [np.zeros(0, np.uint64)]
        while len(keys):
            size = 64 * -(-ROOM * len(keys) // 64)
            at = _places(keys, len(self.sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            self.sizes.append(size)
            words.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[at]]
        self.words = np.concatenate(words)
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        out, left, first = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = _places(keys[left], level, size)
            word, bit = self.words[first + (at >> 6)], (at & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            earlier = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = (self.before[first + (at >> 6)] + earlier)[hit]
            left, first = left[~hit], first + size // 64
        return out
