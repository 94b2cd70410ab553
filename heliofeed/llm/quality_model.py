"""A quality classifier learned from good examples and unlabelled text.

Positive-unlabelled learning: only trusted good documents are labelled. Given
the share of good documents in the corpus, the risk of a classifier on the
unlabelled text splits into known parts; its estimate for bad documents is
kept from going below zero, which a flexible model would otherwise exploit.
The model is logistic regression on the shape of the text: which kinds of
characters follow each other, and how often a word repeats the one before it.
It never sees source, language or ids.

The fit uses at most ``MOST_EXAMPLES`` good and as many unlabelled documents,
chosen by the hash of their ids. Every document is scored.

Defined results: null, empty and blank texts all get one score, that of a text
without features; without good examples every score is the assumed share of
good documents; repeated rows are scored one by one; further columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.llm.hashing import Words, text_blocks
from heliofeed.llm.sampling import hash_sample

MOST_EXAMPLES = 10_000
STEPS = 600
LEARNING_RATE = 0.05

#: Kinds of characters: letters, digits and spaces by type, each common mark by itself, the rest together.
_KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,", b"!", b"?",
          b"'\"", b"-_", b":;=", b"()[]{}", b"<>|", b"#*$%&@~^\\/+`", bytes(range(0x80, 0xC0)), bytes(range(0xC0, 0x100)))
_KIND = np.full(256, len(_KINDS), np.int64)
for _i, _chars in enumerate(_KINDS):
    _KIND[list(_chars)] = _i
_WIDTH = len(_KINDS) + 1
FEATURES = _WIDTH * _WIDTH + 1


def shape_features(texts: pa.Array) -> np.ndarray:
    """One row per text: square roots of the shares of character-kind pairs and of repeated words."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for first, last, data, offsets in text_blocks(texts):
        kinds = _KIND[data]
        pairs = kinds[:-1] * _WIDTH + kinds[1:]
        words = Words(data, offsets)
        same = np.append(False, np.diff(words.hashes()) == 0)
        for row in range(last - first):
            low, high = offsets[row], offsets[row + 1]
            if high - low > 1:
                out[first + row, :-1] = np.bincount(pairs[low:high - 1], minlength=FEATURES - 1) / (high - low - 1)
            low, high = words.of[row], words.of[row + 1]
            if high - low > 1:
                out[first + row, -1] = same[low + 1:high].mean()
            elif high == low:
                out[first + row] = 0
    return np.sqrt(out)


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        margin = (features - self.mean) / self.scale @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> Model:
    """Minimise the non-negative risk by gradient descent; ``prior`` is the share of good documents."""
    base = float(np.log(np.clip(prior, 1e-3, 1 - 1e-3) / np.clip(1 - prior, 1e-3, 1 - 1e-3)))
    mean, scale = (unlabelled.mean(0), unlabelled.std(0) + 0.01) if len(unlabelled) else (np.zeros(FEATURES), np.ones(FEATURES))
    model = Model(mean, scale, np.zeros(FEATURES), base)
    if not len(good) or not len(unlabelled):
        return model
    good, unlabelled = (np.column_stack([(x - mean) / scale, np.ones(len(x))]) for x in (good, unlabelled))
    weights, first, second = np.append(model.weights, base), np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, STEPS + 1):
        of_good, of_rest = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in (good, unlabelled))
        bad_risk = -np.log1p(-np.minimum(of_rest, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(of_good, 1 - 1e-9)).mean()
        bad_slope = of_rest @ unlabelled / len(unlabelled) - prior * (of_good @ good) / len(good)
        good_slope = -prior * ((1 - of_good) @ good) / len(good)
        slope = good_slope + bad_slope if bad_risk >= 0 else -bad_slope
        slope[:-1] += 1e-4 * weights[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        weights = weights - LEARNING_RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return Model(mean, scale, weights[:-1], float(weights[-1]))


def _examples(docs: DataFrame, ids: DataFrame) -> np.ndarray:
    """Features of the documents in a bounded table of ids."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = shape_features(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary())], ["doc_id", "row"])

    chosen = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    rows = sorted((r.doc_id, bytes(r.row)) for r in chosen.mapInArrow(describe, "doc_id long, row binary").collect())
    return np.frombuffer(b"".join(r for _, r in rows), np.float32).reshape(-1, FEATURES).astype(np.float64)


def train_quality_model(docs: DataFrame, good: DataFrame, prior: float) -> Model:
    """Fit on ``docs``; ``good`` holds the doc_ids of trusted documents."""
    return fit(_examples(docs, hash_sample(good, MOST_EXAMPLES)),
               _examples(docs, hash_sample(docs, MOST_EXAMPLES, seed=1)), prior)


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score, the probability that the document is good."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.score(shape_features(batch.column(1))), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
