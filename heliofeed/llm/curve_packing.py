"""Packing of documents into sequences next to documents with similar words.

1. **Points.** The distinct words of a document are hashed to signs, and their
   sums give a point in a few dimensions. Documents that share many words lie
   close together.
2. **Curve.** A Hilbert curve runs through all cells of that space. Documents
   are sorted by the place of their point on it.
3. **Sequences.** The tokens of the sorted documents form one long run, which is
   cut every ``length`` tokens. What is left at its end is cut into sequences
   whose lengths are powers of two, so no sequence needs padding.

The sort ranges over the whole corpus, and equal keys are ordered by document
and row, so a large group of copies is divided between tasks.

Defined results: a null or empty text holds only the end token and lies at the
middle of the space; an empty table gives no sequences; repeated rows are packed
one by one; further columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliofeed.llm.hashing import Words, mix, text_blocks
from heliofeed.llm.packing import WordTokens
from heliofeed.llm.storage import saved

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
DIMENSIONS = 4
#: Cells along each dimension, as a power of two.
BITS = 12
#: Coordinates are about normally distributed; beyond this they fall into the last cell.
WIDEST = 3.0

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def points(texts: pa.Array) -> np.ndarray:
    """A cell per text: its distinct words, hashed to signs and added up in each dimension."""
    out = [np.zeros((0, DIMENSIONS), np.int64)]
    for first, last, data, offsets in text_blocks(texts):
        words = Words(data, offsets)
        # Text and word hash in one number: sorting it brings the repeats of a word together.
        text = np.repeat(np.arange(last - first, dtype=np.uint64), np.diff(words.of))
        both = np.sort(text << np.uint64(40) | words.hashes(lower=True) >> np.uint64(24))
        both = both[np.append(True, both[1:] != both[:-1])[:len(both)]]
        text, hashes = (both >> np.uint64(40)).astype(np.int64), mix(both & np.uint64((1 << 40) - 1))
        size = np.bincount(text, minlength=last - first)
        sums = [2 * np.bincount(text, hashes >> np.uint64(d) & np.uint64(1), last - first) - size for d in range(DIMENSIONS)]
        place = np.stack(sums, axis=1) / np.sqrt(np.maximum(size, 1))[:, None]
        out.append(np.clip((place + WIDEST) / (2 * WIDEST) * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64))
    return np.concatenate(out)


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place of each cell on the Hilbert curve through a cube of ``2 ** bits`` cells a side.

    From the largest halves to the smallest, each step reflects or swaps axes so
    that the part of the curve in the current half looks like the whole curve.
    """
    axes = [column.copy() for column in cells.T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swap)
            if axis is not axes[0]:
                axis ^= swap
    for before, axis in zip(axes[:-1], axes[1:]):
        axis ^= before
    turned = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis ^ turned) >> bit & 1
    return key


def sequence_at(token: int, total: int, length: int) -> tuple[int, int]:
    """Start and end of the sequence that holds a token, in a run of ``total`` tokens."""
    start = token - token % length
    end = start + length
    while end > total or end <= token:
        start = start if end > total else end
        end = start + (1 << (total - start).bit_length() - 1)
    return start, end


def narrow(ids: bytes) -> bytes:
    """32-bit token ids in 16 bits each if all of them fit, as those of most vocabularies do."""
    ids = np.frombuffer(ids, "<u4")
    return ids.astype("<u2").tobytes() if ids.max(initial=0) < 1 << 16 else ids.tobytes()


def widen(ids: bytes, tokens: int) -> bytes:
    """The 32-bit ids of a document with so many tokens."""
    return np.frombuffer(ids, "<u2").astype("<u4").tobytes() if len(ids) == 2 * tokens else ids


def pack_along_curve(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of all documents with their places in sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset;
    neighbouring sequences have neighbouring numbers.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordTokens(tokenizer), np.array([END_TOKEN], "<u4").tobytes()
        for batch in batches:
            ids = [words.text(text.as_py()) + end for text in pc.fill_null(batch.column(1), "").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(hilbert_keys(points(batch.column(1)))), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array(map(narrow, ids), pa.binary())], ["doc_id", "curve_key", "tokens", "ids"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        for batch in batches:
            ends = done + np.cumsum(batch.column(2).to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends, pa.int64())], ["part", "doc_id", "tokens", "ids", "end"])
            done = int(ends[-1]) if len(ends) else done

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, tokens, ids, end, total in zip(*(c.to_pylist() for c in batch.columns)):
                ids, first = widen(ids, tokens), end - tokens
                low = first
                while low < end:
                    sequence, high = sequence_at(low, total, length)
                    high = min(high, end)
                    part = ids[4 * (low - first):4 * (high - first)]
                    rows.append((doc, low - first, high - low, zlib.crc32(part), tokens, sequence, low - sequence))
                    low = high
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    encoded = saved(docs.select(F.col("doc_id").cast("long"), "text")
                    .mapInArrow(encode, "doc_id long, curve_key long, tokens long, ids binary"), "encoded_documents")
    ordered = encoded.orderBy("curve_key", "doc_id", F.monotonically_increasing_id())
    numbered = saved(ordered.select(F.spark_partition_id().alias("part"), "doc_id", "tokens", "ids")
                     .mapInArrow(number, "part int, doc_id long, tokens long, ids binary, end long"), "curve_order")
    # One row per task of the sort.
    sizes = numbered.groupBy("part").agg(F.max("end").alias("tokens"))
    whole = Window.partitionBy()
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"), F.sum("tokens").over(whole).alias("total"))
    return (numbered.join(F.broadcast(sizes), "part")
            .select("doc_id", "tokens", "ids", (F.col("end") + F.col("before")).alias("end"), "total").mapInArrow(cut, _PIECES))
