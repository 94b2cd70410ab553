"""Removal of long byte strings that occur earlier in the corpus.

Every byte covered by a ``WINDOW``-byte string that also starts earlier
(smaller document id, or the same document at a smaller offset) is removed.

The method is prefix doubling over text positions, as in suffix-array
construction: positions are ranked by a short prefix, those that are alone
with their rank drop out, and the rest are reranked by the pair of their rank
and the rank of what follows, until they are alone or the compared text has
reached the threshold. Three choices make it fit a cluster:

* Ranks are fingerprints, so a pair of ranks is found in the text itself and
  a reranking costs one grouping instead of a sort and a join.
* Only sampled positions are ranked. Each window is represented by the
  ``PREFIX``-byte string in it with the smallest fingerprint. Equal windows
  choose equal strings at equal distances, so no repeat is missed, and a run
  of neighbouring windows shares one position.
* The rank pair of a position next covers its whole run of windows. Of equal
  runs, all but the earliest are repeats. Only the earliest runs of positions
  that still share a prefix but differ around it are compared window by
  window.

Defined results: a null or empty text has nothing to remove; texts shorter
than the window are kept whole; repeated rows of a document do not count as
earlier occurrences of each other and all get its result; a document without an
id has no place in the order, so it is kept whole and makes nothing a repeat;
further columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.llm import packets
from heliofeed.llm.hashing import BLOCK, Substrings, mix, text_blocks, text_bytes
from heliofeed.llm.storage import saved

WINDOW = 100
PREFIX = 37
#: Prefixes that start in one window; a power of two, for the sliding minimum.
CHOICES = WINDOW - PREFIX + 1

#: Runs that a task samples before it sends them on.
SENT_RUNS = 1 << 17

_RUNS = "doc_id long, start long, windows long, prefix long, open boolean"
_FIELDS = {"prefix": np.uint64, "rank": np.uint64, "doc": np.int64, "start": np.int64, "windows": np.int64}
_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def sampled_runs(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of windows that share a sampled position: its prefix rank, the run's rank, row, start, length."""
    found = []
    for low in range(0, max(0, len(data) - WINDOW + 1), BLOCK):
        part = data[low:low + BLOCK + WINDOW - 1]
        of = Substrings(part)
        ranks = of.every(PREFIX)
        position = np.arange(len(ranks), dtype=np.uint64)
        smallest = (ranks & ~np.uint64((1 << 21) - 1)) | position
        width = 1
        while width < CHOICES:
            smallest = np.minimum(smallest[:-width], smallest[width:])
            width *= 2
        chosen = (smallest & np.uint64((1 << 21) - 1)).astype(np.int64)
        start = np.arange(low, low + len(chosen))
        row = np.searchsorted(offsets, start, "right") - 1 if len(offsets) < 3 else \
            np.repeat(np.arange(len(offsets) - 1), np.diff(np.clip(offsets, low, low + len(chosen))))
        whole = start + WINDOW <= offsets[row + 1]
        first = whole.copy()
        first[1:] &= ~whole[:-1] | (chosen[1:] != chosen[:-1])
        begin = np.flatnonzero(first)
        stop = np.append(begin[1:], len(chosen))
        count = np.add.reduceat(whole, begin, dtype=np.int64) if len(begin) else stop[:0]
        found.append({"prefix": ranks[chosen[begin]], "rank": of(begin, begin + count + WINDOW - 1),
                      "doc": row[begin], "start": start[begin] - offsets[row[begin]], "windows": count})
    return {name: np.concatenate([f[name] for f in found]).astype(kind) if found else np.zeros(0, kind)
            for name, kind in _FIELDS.items()}


def _by_rank(runs: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The runs ordered by prefix, rank and place, and which are the first of their rank."""
    order = np.lexsort((runs["start"], runs["doc"], runs["rank"], runs["prefix"]))
    runs = {name: values[order] for name, values in runs.items()}
    new = np.ones(len(order), bool)
    new[1:] = (runs["prefix"][1:] != runs["prefix"][:-1]) | (runs["rank"][1:] != runs["rank"][:-1])
    heads = np.flatnonzero(new)
    head = np.repeat(heads, np.diff(np.append(heads, len(order))))
    return runs, (runs["doc"] == runs["doc"][head]) & (runs["start"] == runs["start"][head])


def _send(runs: dict[str, np.ndarray], slots: int) -> pa.RecordBatch:
    """Pack runs by prefix. Repeats found within the batch are settled: they go, spread out, to slots below 0."""
    runs, first = _by_rank(runs)
    # Sampled prefixes have small hashes; mixed again, they fill all slots evenly.
    slot = packets.slot_of(mix(runs["prefix"]), slots)
    slot[~first] = -1 - runs["doc"][~first] % slots
    return packets.pack(slot, runs)


def _in_lots(found: Iterator[dict[str, np.ndarray]], slots: int) -> Iterator[pa.RecordBatch]:
    """Pack runs in lots of about ``SENT_RUNS``."""
    held, count = [], 0
    for runs in found:
        held.append(runs)
        count += len(runs["doc"])
        if count >= SENT_RUNS:
            yield _send({n: np.concatenate([f[n] for f in held]) for n in _FIELDS}, slots)
            held, count = [], 0
    if count:
        yield _send({n: np.concatenate([f[n] for f in held]) for n in _FIELDS}, slots)


def _settle(table: pa.Table) -> pa.Table:
    """Of each rank's runs, all but the first are repeats; first runs stay open while others share their prefix."""
    runs = {name: packets.unpack(table, name, kind) for name, kind in _FIELDS.items()}
    if table.column("slot")[0].as_py() < 0:
        return _rows(runs, np.zeros(len(runs["doc"]), bool))
    runs, first = _by_rank(runs)
    heads = np.flatnonzero(np.append(True, runs["prefix"][1:] != runs["prefix"][:-1]))
    ranks = np.repeat(np.add.reduceat(first, heads, dtype=np.int64), np.diff(np.append(heads, len(first))))
    still_open = first & (ranks > 1)
    keep = ~first | still_open
    return _rows({name: values[keep] for name, values in runs.items()}, still_open[keep])


def _rows(runs: dict[str, np.ndarray], still_open: np.ndarray) -> pa.Table:
    """Flat rows; neighbouring repeated runs of a document that met in one task become one."""
    if not still_open.any():
        order = np.lexsort((runs["start"], runs["doc"]))
        runs = {name: values[order] for name, values in runs.items()}
        new = np.append(True, (runs["doc"][1:] != runs["doc"][:-1])
                        | (runs["start"][1:] > (runs["start"] + runs["windows"])[:-1]))[:len(order)]
        heads = np.flatnonzero(new)
        if len(heads):
            last = np.append(heads[1:], len(order)) - 1
            windows = (runs["start"] + runs["windows"])[last] - runs["start"][heads]
            runs, still_open = {n: v[heads] for n, v in runs.items()} | {"windows": windows}, still_open[heads]
    return pa.table({"doc_id": runs["doc"], "start": runs["start"], "windows": runs["windows"],
                     "prefix": runs["prefix"].view(np.int64), "open": still_open})


def _lists(column: pa.Array, row: int) -> dict[str, np.ndarray]:
    """The fields of one row's list of structs; empty for a null list."""
    items = column[row].values
    return {} if items is None else {f.name: items.field(i).to_numpy() for i, f in enumerate(items.type)}


def find_repeats(docs: DataFrame) -> DataFrame:
    """Runs of repeated windows: (doc_id, start, windows); ``docs`` has doc_id and text."""
    spark = docs.sparkSession
    slots = packets.slot_count(spark)
    packed = packets.schema(*_FIELDS)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for batch in batches:
                batch = batch.filter(batch.column(0).is_valid()) if batch.column(0).null_count else batch
                ids = batch.column(0).to_numpy()
                for first, _, data, offsets in text_blocks(batch.column(1)):
                    runs = sampled_runs(data, offsets)
                    runs["doc"] = ids[first + runs["doc"]]
                    yield runs

        return _in_lots(found(), slots)

    runs = saved(docs.select("doc_id", "text").mapInArrow(sample, packed)
                 .groupBy("slot").applyInArrow(_settle, _RUNS), "repeated_runs")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for batch in batches:
                data, offsets = text_bytes(batch.column(1))
                for row, doc in enumerate(batch.column(0).to_pylist()):
                    own = _lists(batch.column(2), row)
                    if own:
                        yield _single_windows(data[offsets[row]:offsets[row + 1]], own, doc)

        return _in_lots(found(), slots)

    still_open = runs.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "prefix")).alias("runs"))
    # A left join, like the one that cuts the texts, so that Spark shuffles the texts once for both.
    single = (docs.select("doc_id", "text").join(still_open.hint("merge"), "doc_id", "left").mapInArrow(windows, packed)
              .groupBy("slot").applyInArrow(_repeated_windows, _RUNS))
    return runs.where(~F.col("open")).unionByName(single).select("doc_id", "start", "windows")


def _single_windows(text: np.ndarray, runs: dict[str, np.ndarray], doc: int) -> dict[str, np.ndarray]:
    """Every window of a document's open runs as a run of its own."""
    order = np.argsort(runs["start"])
    count = runs["windows"][order]
    start = np.repeat(runs["start"][order] - (np.cumsum(count) - count), count) + np.arange(count.sum())
    ranks = np.zeros(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        last = int(np.searchsorted(start, low + BLOCK, "right"))
        part = start[at:last] - low
        ranks[at:last] = Substrings(text[low:start[last - 1] + WINDOW])(part, part + WINDOW)
        at = last
    return {"prefix": np.repeat(runs["prefix"][order], count).view(np.uint64), "rank": ranks,
            "doc": np.full(len(start), doc, np.int64), "start": start, "windows": np.ones(len(start), np.int64)}


def _repeated_windows(table: pa.Table) -> pa.Table:
    runs = {name: packets.unpack(table, name, kind) for name, kind in _FIELDS.items()}
    if table.column("slot")[0].as_py() >= 0:
        runs, first = _by_rank(runs)
        runs = {name: values[~first] for name, values in runs.items()}
    return _rows(runs, np.zeros(len(runs["doc"]), bool))


def remove_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Each document without its repeated strings.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 and, ``with_text``, the remaining bytes as ``kept`` (they need
    not be valid UTF-8, as matches may start inside a character).
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            out = []
            for row in range(len(batch)):
                text, own = data[offsets[row]:offsets[row + 1]], _lists(batch.column(2), row)
                edges = np.zeros(len(text) + 1, np.int32)
                if own:
                    np.add.at(edges, own["start"], 1)
                    np.add.at(edges, own["start"] + own["windows"] + WINDOW - 1, -1)
                gone = np.cumsum(edges)[:-1] > 0
                kept = text[~gone].tobytes()
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept if with_text else None))
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    runs = find_repeats(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    cleaned = docs.select("doc_id", "text").join(runs.hint("merge"), "doc_id", "left").mapInArrow(cut, _RESULT)
    return cleaned if with_text else cleaned.drop("kept")
