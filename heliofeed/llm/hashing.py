"""Vectorised hashing of the words and substrings of whole text batches.

A text column arrives as one Arrow buffer of UTF-8 bytes. Its prefix sums
``sum(value(byte_i) * BASE**i)`` modulo 2**64 give the hash of any substring
with one subtraction and one multiplication, so words, word shingles and byte
windows are hashed without a Python loop over them. Work arrays cover at most
``BLOCK`` bytes at a time, whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 18
#: The characters that separate words: space and the controls tab to carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    out = values.astype(np.uint64)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xC2B2AE3D27D4EB4F)
    out ^= out >> np.uint64(32)
    return out


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_LENGTH = BLOCK + (1 << 12)
_POWERS, _INVERSES = _powers(_BASE, _LENGTH), _powers(_INVERSE, _LENGTH + 1)
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True


class Substrings:
    """Hashes of any substrings of at most ``BLOCK`` (and a little more) bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * _POWERS[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _INVERSES[starts])

    def every(self, length: int) -> np.ndarray:
        """The hash of each substring of ``length`` bytes, by start."""
        return mix((self.sums[length:] - self.sums[:-length]) * _INVERSES[:len(self.sums) - length])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and each text's offset; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(offsets) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def text_blocks(texts: pa.Array, size: int = BLOCK) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``size`` bytes of text, one row at least: (first, last, bytes, offsets)."""
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class Words:
    """The words of a run of texts: byte ranges, and the word range of each text.

    ``separator`` tells for each byte value whether it separates words; white
    space does by default.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = _IS_SPACE):
        inside = ~separator[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        self.data, self.starts, self.ends = data, np.flatnonzero(begins), np.flatnonzero(ends) + 1
        #: Words ``of[i]`` to ``of[i + 1]`` belong to text i.
        self.of = np.searchsorted(self.starts, offsets)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """One hash per word; ``lower`` folds A-Z first. Words longer than a block are hashed by pieces."""
        out, at = np.zeros(len(self.starts), np.uint64), 0
        while at < len(self.starts):
            low = self.starts[at]
            last = int(np.searchsorted(self.ends, low + BLOCK, "right"))
            if last <= at:
                out[at], at = self._long(low, self.ends[at], lower), at + 1
                continue
            part = self.data[low:self.ends[last - 1]]
            of = Substrings(_LOWER[part] if lower else part)
            out[at:last] = of(self.starts[at:last] - low, self.ends[at:last] - low)
            at = last
        return out

    def _long(self, low: int, high: int, lower: bool) -> np.uint64:
        parts = [self.data[i:min(i + BLOCK, high)] for i in range(low, high, BLOCK)]
        each = [Substrings(_LOWER[p] if lower else p).sums[-1] for p in parts]
        return mix(sequence_hash(np.array(each, np.uint64), len(each)))[0]


def sequence_hash(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive items, by its first item."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - length + 1, np.uint64)
    for i in range(length):
        out = out * np.uint64(_BASE) + hashes[i:i + len(out)]
    return mix(out)
