"""Quality rules: repetition and length limits, then a likelihood ratio.

The first rules are counts within a document. A document that passes them is
judged by how much likelier its n-grams are in trusted text than in the whole
corpus. Both are multinomials over hashed n-grams: runs of ``GRAM_BYTES``
bytes, and for each word whether it repeats the word before it. The log ratio
is divided by the number of n-grams, so long and short documents meet the same
threshold, and the decision is the same on every run.

The corpus counts cover all documents, the trusted counts all trusted ones.
Both are made in one pass.

Defined results: a null, empty or blank text has no words and fails; without
trusted documents every document that passes the counts is kept; repeated rows
are judged one by one; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.llm.hashing import BLOCK, SPACES, Words, mix, sequence_hash, text_blocks

FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"

GRAM_BYTES = 4
BUCKETS = 1 << 16
NEW_WORD, SAME_WORD, NO_GRAM = BUCKETS, BUCKETS + 1, BUCKETS + 2
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
#: Documents whose mean log ratio is lower are rejected.
LEAST_RATIO = -0.15

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_MEASURES = ["doc_id long", *(f"{c} long" for c in _COUNTS), "log_ratio double"]


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between consecutive offsets."""
    total = np.zeros(len(flags) + 1, flags.dtype if flags.dtype.kind == "f" else np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[offsets])


def _among(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


def repeated_words(hashes: np.ndarray, of: np.ndarray, length: int = WINDOW_WORDS) -> np.ndarray:
    """Per text, its words within windows of ``length`` words that occur twice or more in it."""
    text = np.repeat(np.arange(len(of) - 1), np.diff(of))
    windows = sequence_hash(hashes, length)
    whole = np.flatnonzero(text[:len(windows)] == text[length - 1:][:len(windows)])
    key = mix(windows[whole] + text[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, whole[twice], 1)
    np.add.at(edges, whole[twice] + length, -1)
    return _per_text(np.cumsum(edges)[:-1] > 0, of)


def measure(data: np.ndarray, offsets: np.ndarray, words: Words, hashes: np.ndarray) -> list[np.ndarray]:
    """The counts of ``_COUNTS`` for each text."""
    first_bytes = (data & 0xC0) != 0x80
    in_words = ~_among(SPACES)[data]
    lines = []
    for low, high in zip(offsets[:-1], offsets[1:]):
        own = [line for line in data[low:high].tobytes().split(b"\n") if line.strip()]
        lines.append(len(own) - len(set(own)))
    return [np.diff(words.of), _per_text(first_bytes & in_words, offsets),
            _per_text(_among(SYMBOLS)[data], offsets),
            np.array(lines, np.int64), repeated_words(hashes, words.of)]


def byte_grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bucket of the n-gram at each byte, in parts, with each text's range in the part.

    Positions too near the end of their text are in ``NO_GRAM``.
    """
    for low in range(0, len(data), BLOCK):
        part = data[low:low + BLOCK + GRAM_BYTES - 1].astype(np.uint32)
        size = min(BLOCK, len(data) - low)
        hashed = np.zeros(size, np.uint32)
        for i, factor in enumerate(_FACTORS):
            hashed[:len(part) - i] += part[i:i + size] * factor
        bucket = (hashed >> np.uint32(16)).astype(np.int64)
        for back in range(1, GRAM_BYTES):
            last = np.maximum(offsets[1:] - back, offsets[:-1])[offsets[1:] > offsets[:-1]] - low
            bucket[last[(last >= 0) & (last < size)]] = NO_GRAM
        yield bucket, np.clip(offsets - low, 0, size)


def repeats(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its words that differ from the word before them, and those that repeat it."""
    same = np.append(False, hashes[1:] == hashes[:-1])[:len(hashes)]
    same[words.of[:-1][words.of[:-1] < len(hashes)]] = False
    again, count = _per_text(same, words.of), np.diff(words.of)
    return np.maximum(count - 1, 0) - again, again


def ngram_counts(docs: DataFrame, trusted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """N-gram counts of the trusted documents and of all documents, as two arrays of fixed size."""
    # The texts are shuffled, but neither sorted nor spilled: each task holds a hash table of its trusted ids only.
    trusted = trusted.select(F.col("doc_id").alias("trusted_id")).distinct().hint("shuffle_hash")
    marked = docs.select("doc_id", "text").join(trusted, F.col("doc_id") == F.col("trusted_id"), "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, NO_GRAM + 1), np.int64)
        for batch in batches:
            is_trusted = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            for first, last, data, offsets in text_blocks(batch.column(0)):
                chosen, words = is_trusted[first:last], Words(data, offsets)
                for bucket, of in byte_grams(data, offsets):
                    totals[1] += np.bincount(bucket, minlength=NO_GRAM + 1)
                    totals[0] += np.bincount(bucket[np.repeat(chosen, np.diff(of))], minlength=NO_GRAM + 1)
                for bucket, found in zip((NEW_WORD, SAME_WORD), repeats(words, words.hashes())):
                    totals[:, bucket] += found[chosen].sum(), found.sum()
        seen = np.flatnonzero(totals[1])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[0][seen]), pa.array(totals[1][seen])],
                                         ["bucket", "trusted", "corpus"])

    counted = marked.select("text", "trusted_id").mapInArrow(count, "bucket long, trusted long, corpus long")
    table = counted.groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.sum("corpus").alias("corpus")).toPandas()
    out = np.zeros((2, NO_GRAM + 1))
    out[:, table["bucket"].to_numpy(np.int64)] = table["trusted"], table["corpus"]
    return out[0], out[1]


def log_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Per n-gram, the log of its share in trusted text over its share in the corpus.

    Trusted counts are smoothed towards the corpus, so an n-gram too rare to
    judge has a ratio near 0. The two buckets about repeated words are a
    multinomial of their own.
    """
    out = np.zeros(len(corpus))
    for part in (slice(0, BUCKETS), slice(NEW_WORD, NO_GRAM)):
        if trusted[part].sum() and corpus[part].sum():
            share = corpus[part] / corpus[part].sum()
            smooth = 10.0
            expected = share * trusted[part].sum()
            out[part] = np.log((trusted[part] + smooth) / (expected + smooth))
    return out


def judge_quality(docs: DataFrame, trusted: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Every document with its counts, log_ratio, base_failed and kept; ``trusted`` has the doc_ids of good text."""
    ratios = log_ratios(*ngram_counts(docs, trusted))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for _, _, data, offsets in text_blocks(batch.column(1)):
                words = Words(data, offsets)
                hashes = words.hashes()
                new, again = repeats(words, hashes)
                total = new * ratios[NEW_WORD] + again * ratios[SAME_WORD]
                for bucket, of in byte_grams(data, offsets):
                    total += _per_text(ratios[bucket], of)
                grams = new + again + np.maximum(np.diff(offsets) - GRAM_BYTES + 1, 0)
                parts.append([*measure(data, offsets, words, hashes), total / np.maximum(grams, 1)])
            columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 5 + [np.zeros(0)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", *_COUNTS, "log_ratio"])

    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, ", ".join(_MEASURES))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= least_ratio)))
