"""Packing along a space-filling curve, against the tokenizer itself and all cells of small cubes."""

import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from heliofeed.llm.curve_packing import hilbert_keys, narrow, pack_along_curve, points, widen

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, part int, ids string"


@pytest.mark.parametrize("dimensions, bits", [(2, 1), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_each_cell_by_steps_of_one(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert np.array_equal(np.sort(keys), np.arange(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def documents():
    draw = random.Random(3)
    topics = [["".join(draw.choices("abdeghilnorstu", k=6)) for _ in range(60)] for _ in range(4)]
    rows = [(i, " ".join(draw.choices(topics[i % 4], k=draw.randint(60, 200))), 1, "x") for i in range(200)]
    copies = [(1000 + i, rows[0][1], 1, "x") for i in range(50)]
    return [*rows, *copies, rows[5], rows[5], (None, "no id", 1, "x"), (None, None, 1, "x"), (900, "", 1, "x"),
            (901, " \n", 1, "x"), (902, "Long words. " * 3000, 1, "x")]


def test_every_token_once_in_full_sequences(spark):
    rows, length = documents(), 512
    placed = pack_along_curve(spark.createDataFrame(rows, SCHEMA).repartition(5), TOKENIZER, length).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected, total = [], 0
    for doc, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc, len(ids)))
        total += len(ids)
    assert sorted(((r.doc_id, r.doc_tokens) for r in placed if r.start == 0), key=str) == sorted(expected, key=str)

    texts = {doc: text for doc, text, *_ in rows if doc is not None}
    for r in placed:
        if r.doc_id is not None:
            ids = np.array([*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
            assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())

    sequences = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    sizes = []
    for parts in sequences.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at and size > 0
            at += size
        sizes.append(at)
    assert sum(sizes) == total and sizes.count(length) == total // length
    assert all(size & (size - 1) == 0 for size in sizes)


def test_neighbours_share_words(spark):
    """Neighbouring documents are far more often of one topic than the quarter that chance gives."""
    rows = documents()[:200]
    placed = pack_along_curve(spark.createDataFrame(rows, SCHEMA), TOKENIZER, 512).collect()
    order = [r.doc_id for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)) if r.start == 0]
    assert np.mean([a % 4 == b % 4 for a, b in zip(order[:-1], order[1:])]) > 0.6


def test_points_of_long_and_empty_texts():
    long = " ".join(f"w{i}" for i in range(100_000))
    cells = points(pa.array([None, "", long, "a b", "b a a", " A\tB "]))
    assert (cells[0] == cells[1]).all() and (cells[3] == cells[4]).all() and (cells[4] == cells[5]).all()


def test_ids_take_two_bytes_unless_one_is_larger():
    for ids, width in (([], 2), ([1, 65_535, 2], 2), ([1, 65_536], 4)):
        wide = np.array(ids, "<u4").tobytes()
        assert len(narrow(wide)) == width * len(ids) and widen(narrow(wide), len(ids)) == wide


def test_empty_table(spark):
    assert pack_along_curve(spark.createDataFrame([], SCHEMA), TOKENIZER).count() == 0
