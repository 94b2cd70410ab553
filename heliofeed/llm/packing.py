"""Packing of tokenised documents into sequences of bounded length.

Hierarchical residual packing: the pieces are dealt to leaves, and each leaf
packs its own by best fit, longest first. Sequences that are nearly full are
final. The few that can still gain from others go up a tree, where they are
packed again as whole items.

Best fit leaves at most one sequence per task half full or less, and only such
a sequence fits into another one. So a task passes up that one, and as many of
its roomiest others as sequences meet in the next task. No task above the
leaves holds more than ``FANIN * (FANIN + 1)`` items.

Defined results: a null or empty text is one piece that holds only the end
token; longer documents than a sequence are cut into full pieces and a rest;
an empty table gives no sequences; repeated rows are packed one by one;
further columns are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.llm.storage import saved

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
FANIN = 16
#: Words whose tokens a task remembers, about 100 MB at most.
CACHED_WORDS = 400_000
FINAL_MARKS = b".,!?;:#$%&*"

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = "leaf long, origin long, sequence_id long, shift long, fill long, open boolean"


class WordTokens(dict):
    """Token ids, as little-endian 32-bit bytes, by white-space separated word.

    For tokenizers that drop white space, fold letters to lower case and never
    merge letters with marks. The tokens of a text are then those of its words,
    and a word's are those of its letters in lower case and its final marks.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        bare = word.rstrip(FINAL_MARKS)
        # Marks are a run of their own only after a letter or digit; "<" can begin a special token.
        if b"<" not in word and bare.lower() != word and bare.decode("utf-8", "replace")[-1:].isalnum():
            tokens = self[bare.lower()] + (self[word[len(bare):]] if len(bare) < len(word) else b"")
        else:
            ids = ([t.id for t in self.model.tokenize(word.decode())] if word.isalpha()
                   else self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids)
            tokens = np.array(ids, "<u4").tobytes()
        self[word] = tokens
        return tokens

    def text(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents as token runs of at most ``length``: doc_id, piece, start, length, ids_crc32.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordTokens(tokenizer), np.array([END_TOKEN], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), pc.fill_null(batch.column(1), "").cast(pa.binary())):
                ids = words.text(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the fullest bin with room for it."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, count = capacity, count, count + 1
        bins[i], offsets[i] = chosen, capacity - room
        by_room[room - length].append(chosen)
        rooms |= 1 << (room - length)
    return bins, offsets


def _open_bins(fill: np.ndarray, capacity: int) -> np.ndarray:
    """Bins that can gain further up: at most half full, and the roomiest others."""
    chosen = 2 * fill <= capacity
    others = np.flatnonzero(~chosen & (fill < capacity))
    chosen[others[np.argsort(fill[others], kind="stable")[:FANIN]]] = True
    return chosen


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (with a length) with their sequence_id and offset."""
    spark = pieces.sparkSession
    leaves = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def pack_leaf(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece"], ignore_index=True)
        bins, group["offset"] = best_fit(group["length"].to_numpy(), capacity)
        fill = np.bincount(bins, group["length"]).astype(np.int64)
        group["bin"] = (group["leaf"].to_numpy() << 40) + bins
        group["fill"], group["open"] = fill[bins], _open_bins(fill, capacity)[bins]
        return group

    def pack_bins(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["sequence_id", "origin"], ignore_index=True)
        ids, items = np.unique(group["sequence_id"], return_inverse=True)
        lengths = np.zeros(len(ids), np.int64)
        lengths[items] = group["fill"]
        bins, offsets = best_fit(lengths, capacity)
        first = np.full(bins.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, bins, ids)
        fill = np.bincount(bins, lengths).astype(np.int64)
        group["shift"] += offsets[items]
        group["sequence_id"], group["fill"] = first[bins][items], fill[bins][items]
        group["open"] = _open_bins(fill, capacity)[bins][items]
        return group

    extra = ", leaf long, offset long, bin long, fill long, open boolean"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("leaf", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(leaves)))
    packed = saved(dealt.groupBy("leaf").applyInPandas(pack_leaf, columns + extra), "packed_leaves")

    bins = packed.where("open").select("leaf", F.col("bin").alias("origin"), F.col("bin").alias("sequence_id"),
                                       F.lit(0).cast("long").alias("shift"), "fill", "open").distinct()
    moved, span = None, 1
    while span < leaves:
        span *= FANIN
        bins = saved(bins.withColumn("leaf", F.floor(F.col("leaf") / FANIN)).groupBy("leaf")
                     .applyInPandas(pack_bins, _PLACED), "packed_bins")
        final = bins if span >= leaves else bins.where("not open")
        moved = final if moved is None else moved.unionByName(final)
        bins = bins.where("open")
    if moved is None:
        return packed.select(*pieces.columns, F.col("bin").alias("sequence_id"), "offset")
    moved = moved.select(F.col("origin").alias("bin"), "sequence_id", "shift")
    return packed.join(moved, "bin", "left").select(
        *pieces.columns, F.coalesce("sequence_id", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise ``docs`` and pack them: one row per piece with its place in a sequence."""
    return pack_pieces(token_pieces(docs, tokenizer, length), length)
