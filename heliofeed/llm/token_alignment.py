"""Alignment of two tokenizers over a corpus, and how usual each link is.

Both tokenizers cut the same bytes. Where tokens of both end at one byte, a
group ends; tokens of one group are linked, each of the first tokenizer with
each of the second. The count of a pair of token ids is the number of documents
that link them.

1. **First pass.** Each task aligns its documents and counts the pairs.
2. **Sums.** Pairs are dealt to parts by the id of the first tokenizer. Up a
   tree, a node numbers the distinct pairs of its children by a minimal perfect
   hash function and adds the children's counts in a dense vector by number.
3. **Second pass.** Documents are aligned again and each pair is looked up: the
   function gives its number, the pair stored there verifies it, and the vector
   holds its count.

The counts of a pass are sent to all tasks, ``PAIRS_AT_ONCE`` pairs at most. A
corpus with more pairs is aligned once per such share, and the sums are added.

Texts are cut before spaces that follow a character other than white space.
Neither tokenizer joins anything there, so each distinct piece of a batch is
tokenised once.

Defined results: null and empty texts have no tokens, nor have texts that the
second tokenizer does not give back byte for byte; repeated rows count as
documents of their own; an empty table gives an empty result; further columns
are ignored.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import pickle
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.llm.hashing import mix
from heliofeed.llm.perfect_hash import PerfectHash
from heliofeed.llm.storage import saved

#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE_MARK = "▁"
PARTS = 64
FANIN = 16
PAIRS_AT_ONCE = 8_000_000
#: Links that are worked out at once.
LINKS_AT_ONCE = 1 << 22

_AFTER_SPACE = re.compile(r"^ |\s ")
_SPACE = re.compile(r"(?<=\S) ")
_COUNTS = "part int, node long, pairs binary, counts binary"
_INDEX = "part int, n_pairs long, function binary, pairs binary, counts binary, best binary"
_DOCUMENT = [("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
             ("groups_sha256", pa.string()), ("n_best", pa.int64()), ("count_sum", pa.int64())]


def _pieces(text: str) -> list[str]:
    """``text`` without the spaces before which it is cut."""
    return _SPACE.split(text) if _AFTER_SPACE.search(text) else text.split(" ")


class ByteTokens:
    """A byte-level BPE tokenizer from its JSON file, special tokens left out."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        special = {token["content"] for token in tokenizer["added_tokens"]}
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = sorted(set(range(256)) - set(shown))
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        vocabulary = tokenizer["model"]["vocab"]
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.encoding = tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]

    def __call__(self, pieces: list[str]) -> np.ndarray:
        """The ids of all pieces, each after a space."""
        return np.array(self.encoding.encode_ordinary("".join([" " + piece for piece in pieces])), np.int64)


class PieceTokens:
    """A sentence-piece model that puts a space before each text and writes spaces as a mark."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        self.bytes = [bytes([int(self.model.id_to_piece(i)[3:-1], 16)]) if self.model.is_byte(i)
                      else self.model.id_to_piece(i).replace(SPACE_MARK, " ").encode() for i in ids]
        self.lengths = np.array([len(token) for token in self.bytes])
        self.space = self.model.piece_to_id(SPACE_MARK)

    def __call__(self, pieces: list[str]) -> np.ndarray:
        """The ids of all pieces, each after a space; the model adds the first one."""
        ids = self.model.encode(pieces, num_threads=1)
        return np.fromiter(itertools.chain.from_iterable(own or [self.space] for own in ids), np.int64)

    def text(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


@cache
def _written(size: int) -> list[str]:
    """Each id with each of the marks that can follow it."""
    return [f"{i}{mark}" for mark in ",|;" for i in range(size)]


class Alignment:
    """The aligned tokens of a batch of texts, by distinct piece of text."""

    def __init__(self, texts: list[str | None], a: ByteTokens, b: PieceTokens):
        numbers: dict[str, int] = defaultdict(itertools.count().__next__)
        pieces_of = [list(map(numbers.__getitem__, _pieces(text))) if text else [] for text in texts]
        pieces = list(numbers)
        # Pieces that end with white space would run into the next one's space: each goes on its own.
        open_ended = [i for i, piece in enumerate(pieces) if not piece or piece[-1].isspace()]
        odd = set(open_ended)
        runs = [[i for i in range(len(pieces)) if i not in odd] if odd else range(len(pieces)), *([i] for i in open_ended)]
        ids, number = ([], []), []
        for run in runs:
            own = [pieces[i] for i in run]
            for part, whole in self._valid(own, a, b) if own else ():
                ids[0].append(part[0])
                ids[1].append(part[1])
                number += [run[i] for i in whole]
        self.n_pieces = len(pieces)
        known = np.zeros(len(pieces), bool)
        known[number] = True
        pieces_of = [own if known[own].all() else [] for own in pieces_of]
        #: Pieces of the texts end to end, and the text of each.
        self.texts = len(texts)
        self.pieces = np.fromiter(itertools.chain.from_iterable(pieces_of), np.int64)
        self.text = np.repeat(np.arange(len(texts)), [len(own) for own in pieces_of])
        ids_a, ids_b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in ids)
        sizes = np.array([1 + len(pieces[i].encode()) for i in number], np.int64)
        self._group(np.array(number, np.int64), np.cumsum(sizes), ids_a, ids_b, a.lengths, b.lengths)

    @staticmethod
    def _valid(pieces: list[str], a: ByteTokens, b: PieceTokens):
        """The ids of pieces that the second tokenizer gives back byte for byte, and which these are."""
        ids = b(pieces)
        if b.text(ids) == (" " + " ".join(pieces)).encode():
            yield (a(pieces), ids), range(len(pieces))
            return
        whole = [i for i, piece in enumerate(pieces) if b.text(b([piece])) == (" " + piece).encode()]
        if whole:
            kept = [pieces[i] for i in whole]
            yield (a(kept), b(kept)), whole

    def _group(self, number: np.ndarray, stops: np.ndarray, a: np.ndarray, b: np.ndarray, length_a: np.ndarray, length_b: np.ndarray) -> None:
        """Cut the tokens of all pieces into groups, and link each group's tokens.

        ``number`` and ``stops`` are the pieces in their order here, and the byte at which each ends.
        """
        end_a, end_b = np.cumsum(length_a[a]), np.cumsum(length_b[b])
        cut = np.zeros((2, 1 + (stops[-1] if len(stops) else 0)), bool)
        cut[0, end_a], cut[1, end_b] = True, True
        cut = cut[0] & cut[1]
        before = np.cumsum(cut) - cut
        self.group_a, self.group_b, self.a, self.b = before[end_a], before[end_b], a, b
        owner = number[np.searchsorted(stops, np.flatnonzero(cut))]
        self.in_a, self.in_b = np.bincount(self.group_a, minlength=len(owner)), np.bincount(self.group_b, minlength=len(owner))
        self.first_a, self.first_b = np.cumsum(self.in_a) - self.in_a, np.cumsum(self.in_b) - self.in_b
        self.owner, self.ids = owner, max(len(length_a), len(length_b))
        self.n_a, self.n_b, self.n_groups, self.n_links = (
            self._by_piece(owner, values) for values in (self.in_a, self.in_b, np.ones_like(owner), self.in_a * self.in_b))

        # The distinct pairs of each piece, with the number of links. One number holds piece and tokens.
        piece, count, codes, links = owner[self.group_a], self.in_b[self.group_a], [a[:0]], [a[:0]]
        at, steps, size_a, size_b = 0, np.cumsum(count), len(length_a), len(length_b)
        while at < len(a):
            last = max(at + 1, int(np.searchsorted(steps, steps[at] - count[at] + LINKS_AT_ONCE, "right")))
            own = count[at:last]
            other = np.repeat(self.first_b[self.group_a[at:last]] - (np.cumsum(own) - own), own) + np.arange(own.sum())
            code, times = np.unique(np.repeat(piece[at:last] * size_a + a[at:last], own) * size_b + b[other], return_counts=True)
            codes.append(code)
            links.append(times)
            at = last
        code, self.pair_links = np.concatenate(codes), np.concatenate(links)
        token_a, token_b = code // size_b % size_a, code % size_b
        self.pair_piece, self.pair = code // size_b // size_a, (token_a << 32 | token_b).astype(np.uint64)

    def _by_piece(self, piece: np.ndarray, values: np.ndarray) -> np.ndarray:
        out = np.zeros(self.n_pieces, np.int64)
        np.add.at(out, piece, values)
        return out

    def pair_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs of the batch, and how many texts link each."""
        pairs, number = np.unique(self.pair, return_inverse=True)
        order = np.argsort(self.pair_piece, kind="stable")
        number, many = number[order], np.bincount(self.pair_piece, minlength=self.n_pieces)
        first, seen = np.cumsum(many) - many, _distinct(self.text * self.n_pieces + self.pieces)
        text, piece = np.divmod(seen, max(1, self.n_pieces))
        own = many[piece]
        at = np.repeat(first[piece] - (np.cumsum(own) - own), own) + np.arange(own.sum())
        linked = _distinct(number[at] * self.texts + np.repeat(text, own))
        return pairs, np.bincount(linked // max(1, self.texts), minlength=len(pairs))

    def per_piece(self, values: np.ndarray) -> np.ndarray:
        """Sums by piece of ``values`` of its links, given by pair."""
        return self._by_piece(self.pair_piece, values * self.pair_links)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums by text of ``values`` given by piece."""
        out = np.zeros(self.texts, np.int64)
        np.add.at(out, self.text, values[self.pieces])
        return out

    def digests(self) -> list[str]:
        """SHA-256 of the groups of each text, as ``a1,a2|b1;a3|b2``; empty without tokens."""
        size = self.ids
        written = np.zeros(len(self.a) + len(self.b), np.int64)
        at_a, at_b = np.arange(len(self.a)), np.arange(len(self.b))
        last_a = at_a + 1 == (self.first_a + self.in_a)[self.group_a]
        last_b = at_b + 1 == (self.first_b + self.in_b)[self.group_b]
        written[at_a + self.first_b[self.group_a]] = self.a + size * last_a
        written[at_b + (self.first_a + self.in_a)[self.group_b]] = self.b + 2 * size * last_b
        names = list(map(_written(size).__getitem__, written.tolist()))
        groups, tokens = [""] * self.n_pieces, self.in_a + self.in_b
        heads = np.flatnonzero(np.append(True, self.owner[1:] != self.owner[:-1])[:len(self.owner)])
        starts = np.append((np.cumsum(tokens) - tokens)[heads], len(names)).tolist()
        for piece, i, j in zip(self.owner[heads].tolist(), starts[:-1], starts[1:]):
            groups[piece] = "".join(names[i:j])
        cuts, pieces = np.searchsorted(self.text, np.arange(self.texts + 1)).tolist(), self.pieces.tolist()
        return [hashlib.sha256("".join(map(groups.__getitem__, pieces[i:j]))[:-1].encode()).hexdigest() if j > i else ""
                for i, j in zip(cuts[:-1], cuts[1:])]


def _part_of(pairs: np.ndarray) -> np.ndarray:
    return (mix(pairs >> np.uint64(32)) % np.uint64(PARTS)).astype(np.int64)


def _added(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[PerfectHash, np.ndarray, np.ndarray]:
    """The perfect hash function of the distinct pairs, and pairs and summed counts by its numbers."""
    distinct = np.unique(np.concatenate(pairs))
    function = PerfectHash(distinct)
    keys, total = np.empty_like(distinct), np.zeros(len(distinct), np.int64)
    keys[function(distinct)] = distinct
    for own, count in zip(pairs, counts):
        total[function(own)] += count
    return function, keys, total


def _unpacked(table: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
    return ([np.frombuffer(x, np.uint64) for x in table.column("pairs").to_pylist()],
            [np.frombuffer(x, np.int64) for x in table.column("counts").to_pylist()])


def _add(table: pa.Table) -> pa.Table:
    _, keys, total = _added(*_unpacked(table))
    return pa.table({"part": table.column("part")[:1], "node": table.column("node")[:1],
                     "pairs": [keys.tobytes()], "counts": [total.tobytes()]})


def _index(table: pa.Table) -> pa.Table:
    """One part's function, pairs and counts, and whether a count is the highest of its first token."""
    function, keys, total = _added(*_unpacked(table))
    tokens, token = np.unique(keys >> np.uint64(32), return_inverse=True)
    highest = np.zeros(len(tokens), np.int64)
    np.maximum.at(highest, token, total)
    return pa.table({"part": table.column("part")[:1], "n_pairs": [len(keys)], "function": [pickle.dumps(function)],
                     "pairs": [keys.tobytes()], "counts": [total.tobytes()], "best": [(total == highest[token]).tobytes()]})


def count_pairs(docs: DataFrame, a: str, b: str) -> DataFrame:
    """How many documents link each pair of token ids, as one row per part of the pairs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, found = (ByteTokens(a), PieceTokens(b)), (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        for batch in batches:
            new = Alignment(batch.column(0).to_pylist(), *tokens).pair_counts()
            pairs, number = np.unique(np.concatenate([found[0], new[0]]), return_inverse=True)
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, number, np.concatenate([found[1], new[1]]))
            found = pairs, total
        part, node = _part_of(found[0]), TaskContext.get().partitionId()
        own = [(p, node, found[0][part == p].tobytes(), found[1][part == p].tobytes()) for p in np.unique(part).tolist()]
        columns = list(zip(*own)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
            ["part", "node", "pairs", "counts"])

    counts = saved(docs.select("text").mapInArrow(count, _COUNTS), "pair_counts")
    nodes = (counts.agg(F.max("node")).first()[0] or 0) + 1
    while nodes > FANIN:
        counts = counts.withColumn("node", F.floor(F.col("node") / FANIN))
        counts = saved(counts.groupBy("part", "node").applyInArrow(_add, _COUNTS), "pair_counts")
        nodes = -(-nodes // FANIN)
    return saved(counts.groupBy("part").applyInArrow(_index, _INDEX), "pair_index")


def _shares(index: DataFrame) -> Iterator[list[int]]:
    """Parts of the index that are looked up in one pass."""
    share, size = [], 0
    for part, n_pairs in sorted(index.select("part", "n_pairs").collect()):
        if share and size + n_pairs > PAIRS_AT_ONCE:
            yield share
            share, size = [], 0
        share, size = [*share, part], size + n_pairs
    yield share


def align_tokens(docs: DataFrame, a: str, b: str) -> DataFrame:
    """Per document its aligned tokens, and how usual their links are in the corpus.

    ``a`` is the path of a byte-level BPE tokenizer (JSON), ``b`` that of a
    sentence-piece model; every executor must be able to read both. Columns:
    doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best (links whose
    count is the highest of their first token), count_sum (over all links).
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    index = count_pairs(texts, a, b)

    def look_up(share):
        def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokens = ByteTokens(a), PieceTokens(b)
            parts = {row["part"]: (pickle.loads(row["function"]), np.frombuffer(row["pairs"], np.uint64),
                                   np.frombuffer(row["counts"], np.int64), np.frombuffer(row["best"], bool))
                     for row in share.value}
            for batch in batches:
                own = Alignment(batch.column(1).to_pylist(), *tokens)
                pairs, number = np.unique(own.pair, return_inverse=True)
                count, best, part = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64), _part_of(pairs)
                for p, (function, keys, counts, bests) in parts.items():
                    chosen = np.flatnonzero(part == p)
                    place = function(pairs[chosen])
                    known = keys[place] == pairs[chosen]
                    count[chosen[known]], best[chosen[known]] = counts[place[known]], bests[place[known]]
                columns = [own.per_text(own.n_a), own.per_text(own.n_b), own.per_text(own.n_groups), own.per_text(own.n_links),
                           own.digests(), own.per_text(own.per_piece(best[number])), own.per_text(own.per_piece(count[number]))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(c, t) for c, (_, t) in zip(columns, _DOCUMENT)), batch.column(2)],
                    ["doc_id", *(n for n, _ in _DOCUMENT), "row"])
        return align

    schema = ", ".join(["doc_id long", *(f"{n} {'string' if t == pa.string() else 'long'}" for n, t in _DOCUMENT), "row long"])
    rows = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    shares = [spark.sparkContext.broadcast([row.asDict() for row in index.where(F.col("part").isin(share)).collect()])
              for share in _shares(index)]
    passes = [rows.mapInArrow(look_up(share), schema) for share in shares]
    if len(passes) == 1:
        return passes[0].drop("row")
    # Each row comes once per pass; equal rows are added together and shared out again.
    same = ["doc_id", "row", *(n for n, _ in _DOCUMENT[:5])]
    return (reduce(DataFrame.unionByName, passes).groupBy(*same)
            .agg(F.count("*").alias("n"), F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
            .withColumn("copies", F.expr(f"n div {len(passes)}"))
            .withColumns({"n_best": F.expr("n_best div copies"), "count_sum": F.expr("count_sum div copies")})
            .select("doc_id", *(F.col(n).cast("string" if t == pa.string() else "long") for n, t in _DOCUMENT),
                    F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy"))
