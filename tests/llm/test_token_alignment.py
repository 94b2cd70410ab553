"""Aligned tokens against a plain version that follows the byte ranges one by one."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from heliofeed.llm import token_alignment
from heliofeed.llm.perfect_hash import PerfectHash

FOLDER = os.environ.get("TOKENIZER_DIR", "")
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, pair long, n_a string"

TEXTS = [
    "The cat sat on the mat.", "the  cat\tsat \n on\r\n\r\nthe mat ", " leading and trailing  ", "", None, " ", "   ", "\n",
    "don't <|endoftext|> stop </s> <unk> <0x41>", "naïve café ﬁ é 日本語のテキスト 🙂🙃", "a b   c\x1c d\x85e",
    "a mark ▁ of its own", "x" * 300, "Qz9#kL2$" * 40, "The cat sat on the mat.", "9 99 999 9999,99.9", "ab!? ?!ba",
]


def plain(texts):
    byte_level, model = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    byte_level.encode_special_tokens = True
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    aligned = []
    for text in texts:
        if not text:
            aligned.append(None)
            continue
        a = [(i, bytes(byte_of[c] for c in byte_level.id_to_token(i)))
             for i in byte_level.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode()) for i in model.encode(text)]
        whole = (" " + text).encode()
        if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            aligned.append(None)
            continue
        groups, end_a, end_b = [([], [])], 0, 0
        a, b = a[::-1], b[::-1]
        while a or b:
            if end_a <= end_b and a:
                token, data = a.pop()
                groups[-1][0].append(token)
                end_a += len(data)
            else:
                token, data = b.pop()
                groups[-1][1].append(token)
                end_b += len(data)
            if end_a == end_b:
                groups.append(([], []))
        aligned.append(groups[:-1])
    links = [[(x, y) for ga, gb in groups or [] for x in ga for y in gb] for groups in aligned]
    counts = Counter(pair for own in links for pair in set(own))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    out = []
    for groups, own in zip(aligned, links):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups or [])
        out.append((sum(len(x) for x, _ in groups or []), sum(len(y) for _, y in groups or []), len(groups or []), len(own),
                    hashlib.sha256(text.encode()).hexdigest() if groups else "",
                    sum(counts[p] == best[p[0]] for p in own), sum(counts[p] for p in own)))
    return out


def found(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    out = token_alignment.align_tokens(docs, A, B)
    return sorted((tuple(r) for r in out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum")
                   .collect()), key=str)


@pytest.mark.parametrize("at_once", [8_000_000, 20])
def test_equals_plain_alignment(spark, monkeypatch, at_once):
    """Also when the pairs are looked up in several passes; repeated rows and rows without an id stay."""
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", at_once)
    monkeypatch.setattr(token_alignment, "PARTS", 5)
    monkeypatch.setattr(token_alignment, "LINKS_AT_ONCE", 7)
    monkeypatch.setattr(token_alignment, "FANIN", 2)
    texts = [*TEXTS, TEXTS[0], TEXTS[0], TEXTS[9]]
    ids = [*range(len(TEXTS)), 0, 0, None]
    expected = sorted(((i, *row) for i, row in zip(ids, plain(texts))), key=str)
    assert found(spark, [(i, t, 1, "x") for i, t in zip(ids, texts)]) == expected


def test_empty_table(spark):
    assert found(spark, []) == []


def test_numbers_of_keys_are_minimal():
    keys = np.unique(np.random.default_rng(5).integers(0, 1 << 63, 50_000, dtype=np.uint64))
    assert np.array_equal(np.sort(PerfectHash(keys)(keys)), np.arange(len(keys)))
