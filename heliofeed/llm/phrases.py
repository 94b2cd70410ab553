"""Phrases whose words occur together far more often than apart, per language.

All runs of up to four words are counted exactly, by a HAT-trie that is spread
over the cluster:

0. **Shared numbers.** A first pass finds the most frequent words. They get numbers
   that all tasks share, so that phrases travel as small numbers.
1. **In a task**, each word with its next three is one entry in a trie of word
   ids. Entries are kept in hash containers below its upper levels. A container
   serves several first words until it grows too large; then it bursts into one
   container for each second word.
2. **Runs.** When the trie outgrows its share of memory, its largest subtrees
   are written out whole, as sorted runs. Shared numbers keep runs small however
   many shares they are dealt to; only other words travel with their hashes.
3. **Merge.** Runs are dealt by their first three words and merged in each share.
   Counts of shorter phrases are sums over the entries below them.

Only phrases that occur ``least`` times leave the merge. Every part of such a
phrase does too, so scores need no others.

Words are known by 64-bit hashes of language and text; the merge stops if two
words share one.

Defined results: null and empty texts have no words; a null language is
``und``; repeated rows count again; an empty table gives an empty result;
further columns are ignored.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliofeed.llm import packets
from heliofeed.llm.hashing import Words, mix, sequence_hash, text_blocks
from heliofeed.llm.storage import saved

LONGEST = 4
LEAST = 30
#: A phrase goes if a longer one has this share of its occurrences, in percent.
COVERED = 80
TOP = 2000

#: Characters that end a run of words, and those that only separate words.
STOPS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"
_STOP, _SEPARATOR = np.zeros(256, bool), np.zeros(256, bool)
_STOP[list(STOPS)] = _SEPARATOR[list(STOPS + SPACES)] = True

#: Cells in which a task finds its frequent words, as a power of two.
CELLS = 22
#: A word with this share of all words has a number that all tasks share, as a negative power of two.
FREQUENT = 19

#: Entries of a task's trie, about 100 bytes each, and words it numbers.
ENTRIES = 500_000
WORDS = 1 << 17
#: Entries of one container.
BURST = 1 << 15
_ID = 20
_MASK = np.uint64((1 << _ID) - 1)
#: First words that share a container, as a power of two; their last bits lead the entry.
_SHARED = 4

_RUNS = "slot int, hashes binary, size int, entries binary, counts binary"
_COUNTS = "words array<long>, n long, lang string, word string"
_NO_WORD = np.zeros(1, np.uint64)


def _groups(path: np.ndarray, entries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(path, kind="stable")
    path, entries = path[order], entries[order]
    cuts = [0, *(np.flatnonzero(path[1:] != path[:-1]) + 1).tolist(), len(path)]
    return ((int(path[a]), entries[a:b]) for a, b in zip(cuts[:-1], cuts[1:]) if b > a)


class PhraseTrie:
    """Counts of entries: a first word id, and up to three more in one number."""

    def __init__(self):
        self.nodes: dict[int, Counter | dict[int, Counter]] = {}
        self.size = 0

    def add(self, first: np.ndarray, rest: np.ndarray) -> None:
        lead = (first & np.uint64((1 << _SHARED) - 1)) << np.uint64(3 * _ID)
        for path, entries in _groups(first >> np.uint64(_SHARED), lead | rest):
            node = self.nodes.setdefault(path, Counter())
            if isinstance(node, Counter):
                self._count(node, entries)
                if len(node) > BURST:
                    self.nodes[path] = self._burst(node)
            else:
                for second, own in _groups(entries >> np.uint64(2 * _ID) & _MASK, entries):
                    self._count(node.setdefault(second, Counter()), own)

    def _count(self, container: Counter, entries: np.ndarray) -> None:
        self.size -= len(container)
        container.update(entries.tolist())
        self.size += len(container)

    def _burst(self, container: Counter) -> dict[int, Counter]:
        below: dict[int, Counter] = defaultdict(Counter)
        for entry, n in container.items():
            below[entry >> 2 * _ID & int(_MASK)][entry] = n
        return dict(below)

    def spill(self, keep: int) -> tuple[np.ndarray, np.ndarray]:
        """Take out the largest subtrees until ``keep`` entries are left: sorted word ids, and counts."""
        sizes = {path: len(node) if isinstance(node, Counter) else sum(map(len, node.values())) for path, node in self.nodes.items()}
        runs = []
        for path in sorted(sizes, key=sizes.get, reverse=True):
            if self.size <= keep:
                break
            node = self.nodes.pop(path)
            self.size -= sizes[path]
            for container in [node] if isinstance(node, Counter) else node.values():
                entries = np.fromiter(container, np.uint64, len(container))
                first = np.uint64(path << _SHARED) | entries >> np.uint64(3 * _ID)
                runs.append(np.stack([first, *(entries >> np.uint64(s * _ID) & _MASK for s in (2, 1, 0)),
                                      np.fromiter(container.values(), np.uint64, len(container))]))
        rows = np.concatenate(runs or [np.zeros((LONGEST + 1, 0), np.uint64)], axis=1)
        rows = rows[:, np.lexsort(rows[LONGEST - 1::-1])]
        return rows[:LONGEST], rows[LONGEST]


def _heads(columns: list[np.ndarray]) -> np.ndarray:
    """Where a new combination of values begins in sorted columns."""
    new = np.zeros(max(0, len(columns[0]) - 1), bool)
    for column in columns:
        new |= column[1:] != column[:-1]
    return np.append([0], np.flatnonzero(new) + 1)[:len(columns[0])]


class _Task:
    """Words and phrases of the texts that one task reads."""

    def __init__(self, slots: int, shared: np.ndarray = _NO_WORD):
        self.slots, self.shared = slots, shared
        self._forget()

    def _forget(self) -> None:
        self.trie, self.hashes = PhraseTrie(), self.shared.tolist()
        self.numbers = defaultdict(count(len(self.hashes)).__next__, zip(self.hashes, count()))
        self.counts, self.texts = np.zeros(len(self.hashes), np.int64), {}

    def read(self, data: np.ndarray, offsets: np.ndarray, langs: list[str]) -> None:
        words, text, hashes = _words(data, offsets, langs)
        if not len(hashes):
            return
        # A run of words ends at each stop.
        run, starts, ends = np.cumsum(_STOP[data])[words.starts] + text * (len(data) + 1), words.starts, words.ends
        distinct, sample, number, many = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        ids = np.array([self.numbers[h] for h in distinct.tolist()], np.int64)
        self.hashes += distinct[ids >= len(self.hashes)].tolist()
        self.counts = np.append(self.counts, np.zeros(len(self.hashes) - len(self.counts), np.int64))
        for at in np.flatnonzero(self.counts[ids] == 0).tolist():
            word = sample[at]
            self.texts[int(ids[at])] = langs[text[word]], data[starts[word]:ends[word]].tobytes().lower().decode()
        self.counts[ids] += many

        ids = ids[number].astype(np.uint64)
        rest = np.zeros(len(ids), np.uint64)
        for step in range(1, LONGEST):
            if step < len(ids):
                rest[:-step] |= np.where(run[step:] == run[:-step], ids[step:], np.uint64(0)) << np.uint64((LONGEST - 1 - step) * _ID)
        self.trie.add(ids[rest > 0], rest[rest > 0])

    def full(self) -> bool:
        return self.trie.size > ENTRIES or self._many_words()

    def _many_words(self) -> bool:
        return len(self.hashes) - len(self.shared) >= WORDS

    def runs(self, everything: bool = False) -> Iterator[pa.RecordBatch]:
        """The largest subtrees, or all that is left and the words."""
        everything = everything or self._many_words()
        ids, counts = self.trie.spill(0 if everything else ENTRIES // 2)
        hashes = np.array(self.hashes, np.uint64)
        if len(counts):
            # Pairs go apart: their counts add up over all third words.
            heads = _heads([ids[0], ids[1]])
            pairs = np.concatenate([ids[:2, heads], np.zeros((2, len(heads)), np.uint64)])
            longer = ids[2] > 0
            ids = np.concatenate([pairs, ids[:, longer]], axis=1).astype(np.int64)
            counts = np.concatenate([np.add.reduceat(counts, heads), counts[longer]])
            yield _packed(packets.slot_of(_prefix(hashes[ids[:3]]), self.slots), ids, counts, hashes, len(self.shared))
        if everything:
            seen, rows = np.flatnonzero(self.counts), []
            slot = packets.slot_of(mix(hashes[seen]), self.slots)
            for s in np.unique(slot).tolist():
                chosen = seen[slot == s]
                words = json.dumps([*zip(*(self.texts[i] for i in chosen.tolist()))], ensure_ascii=False).encode()
                rows.append((-1 - s, b"", len(words), pa.compress(words, "zstd", asbytes=True), _compressed(self.counts[chosen])))
            yield _batch(rows)
            self._forget()


def _salted(hashes: np.ndarray, lang: np.ndarray | int) -> np.ndarray:
    """Word hashes that differ by language; never 0, which stands for no word."""
    return np.maximum(mix(hashes ^ np.asarray(lang, np.uint64)), np.uint64(1))


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELLS)).astype(np.int64)


def _words(data: np.ndarray, offsets: np.ndarray, langs: list[str]) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of some texts, and the text and hash of each."""
    words = Words(data, offsets, _SEPARATOR)
    text = np.repeat(np.arange(len(langs)), np.diff(words.of))
    return words, text, _salted(words.hashes(lower=True), np.array([hash_text(lang) for lang in langs], np.uint64)[text])


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, list[str]]]:
    langs = pc.fill_null(batch.column(1), "und").to_pylist()
    for first, last, data, offsets in text_blocks(batch.column(0)):
        yield data, offsets, langs[first:last]


def shared_words(texts: DataFrame) -> np.ndarray:
    """Hashes of the most frequent words, most frequent first, after 0 for no word; 2 ** FREQUENT at most.

    They only make runs smaller: no count depends on which words are among them.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, most, frequent = np.zeros(1 << CELLS, np.int64), np.zeros(1 << CELLS, np.int32), np.zeros(1 << CELLS, np.uint64)
        for batch in batches:
            for block in _blocks(batch):
                words, n = np.unique(_words(*block)[2], return_counts=True)
                np.add.at(counts, _cell(words), n)
                order = np.argsort(n, kind="stable")
                order = order[n[order] > most[_cell(words[order])]]
                most[_cell(words[order])], frequent[_cell(words[order])] = n[order], words[order]
        total = counts.sum()
        found = np.flatnonzero(counts > total >> FREQUENT)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(frequent[found], _NO_WORD).view(np.int64)), pa.array(np.append(counts[found], total))],
                                         ["word", "n"])

    counts = saved(texts.mapInArrow(tally, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "frequent_words")
    total = counts.where("word = 0").agg(F.max("n")).first()[0] or 0
    found = counts.where(F.col("n") > total >> FREQUENT).toArrow()
    return found["word"].to_numpy()[np.argsort(-found["n"].to_numpy(), kind="stable")].view(np.uint64) if total else _NO_WORD


def _compressed(numbers: np.ndarray) -> bytes:
    """Numbers by their first bytes, then their second bytes and so on: the upper ones are mostly equal."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(*numbers.shape, -1)
    return pa.compress(np.moveaxis(planes, -1, -2).tobytes(), "zstd", asbytes=True)


def _decompressed(data: bytes, shape: tuple[int, ...], kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, int(np.prod(shape)) * width, "zstd"), np.uint8).reshape(*shape[:-1], width, shape[-1])
    return np.ascontiguousarray(np.moveaxis(planes, -2, -1)).view(kind)[..., 0]


def _packed(slot: np.ndarray, ids: np.ndarray, counts: np.ndarray, hashes: np.ndarray, shared: int) -> pa.RecordBatch:
    """Phrases as one row per slot, by the shared numbers of their words; the hashes of other words come along once."""
    order, rows = np.argsort(slot, kind="stable"), []
    slot, ids, counts = slot[order], ids[:, order], counts[order].astype("<i8")
    cuts = [0, *(np.flatnonzero(np.diff(slot)) + 1).tolist(), len(slot)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        entries = ids[:, a:b]
        other = entries >= shared
        words, places = np.unique(entries[other], return_inverse=True)
        entries[other] = shared + places
        rows.append((int(slot[a]), hashes[words].tobytes(), b - a, _compressed(entries.astype("<u4")), _compressed(counts[a:b])))
    return _batch(rows)


def _unpacked(table: pa.Table, shared: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The word hashes of all phrases by position, and their counts."""
    hashes, entries, counts, known = [shared], [], [], 0
    for words, size, places, own in zip(*(table.column(c).to_pylist() for c in ("hashes", "size", "entries", "counts"))):
        places = _decompressed(places, (LONGEST, size), "<u4").astype(np.int64)
        places[places >= len(shared)] += known
        hashes.append(np.frombuffer(words, np.uint64))
        known += len(hashes[-1])
        entries.append(places)
        counts.append(_decompressed(own, (size,), "<i8"))
    return list(np.concatenate(hashes)[np.concatenate(entries, axis=1)]), np.concatenate(counts)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    types = (pa.int32(), pa.binary(), pa.int32(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["slot", "hashes", "size", "entries", "counts"])


@lru_cache(1024)
def hash_text(text: str) -> int:
    """A hash of a short text, by the hashes of its characters."""
    codes = np.array([ord(c) + 1 for c in text] or [0], np.uint64)
    return int(sequence_hash(mix(codes), len(codes))[0])


def _prefix(keys: np.ndarray) -> np.ndarray:
    return mix(mix(mix(keys[0]) + keys[1]) + keys[2])


def _merge(least: int, shared: np.ndarray = _NO_WORD):
    def phrases(table: pa.Table) -> pa.Table:
        keys, counts = _unpacked(table, shared)
        order = np.lexsort(keys[::-1])
        keys, counts = [k[order] for k in keys], counts[order]
        found, totals = [], []
        for size in (3, 4):
            heads = _heads(keys[:size])
            total = np.add.reduceat(counts, heads)
            kept = (total >= least) & ((keys[3][heads] > 0) | (size == 3))
            found += [[w for w in row if w] for row in np.stack([k[heads[kept]] for k in keys[:size]], axis=1).view(np.int64).tolist()]
            totals += total[kept].tolist()
        return _counts(found, totals, [None] * len(found), [None] * len(found))

    def words(table: pa.Table) -> pa.Table:
        parts = [json.loads(pa.decompress(x, n, "zstd", asbytes=True)) for x, n in zip(table.column("entries").to_pylist(), table.column("size").to_pylist())]
        counts = np.concatenate([_decompressed(x, (len(part[0]),), "<i8") for x, part in zip(table.column("counts").to_pylist(), parts)])
        langs, texts = (np.array([x for part in parts for x in part[i]], object) for i in (0, 1))
        hashes = np.concatenate([_words(data, offsets, langs[first:last].tolist())[2]
                                 for first, last, data, offsets in text_blocks(pa.array(texts, pa.large_string()))])
        distinct, first, number = np.unique(hashes, return_index=True, return_inverse=True)
        if (texts != texts[first][number]).any() or (langs != langs[first][number]).any():
            raise ValueError("two words share a hash")
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, number, counts)
        rare = Counter()
        for lang, n in zip(langs[first][total < least].tolist(), total[total < least].tolist()):
            rare[lang] += n
        kept = np.flatnonzero(total >= least)
        return _counts([[w] for w in distinct[kept].view(np.int64).tolist()] + [[]] * len(rare), total[kept].tolist() + list(rare.values()),
                       langs[first][kept].tolist() + list(rare), texts[first][kept].tolist() + [None] * len(rare))

    return lambda table: words(table) if table.column("slot")[0].as_py() < 0 else phrases(table)


def _counts(words, n, langs, texts) -> pa.Table:
    return pa.table([pa.array(words, pa.list_(pa.int64())), pa.array(n, pa.int64()), pa.array(langs, pa.string()), pa.array(texts, pa.string())],
                    names=["words", "n", "lang", "word"])


def count_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Runs of one to four words that occur ``least`` times or more: words (as hashes), n, and lang and word of single ones.

    Rows without words hold how often all rarer words of a language occur together.
    """
    slots, texts = packets.slot_count(docs.sparkSession), docs.select("text", F.col("lang").cast("string"))
    shared = shared_words(texts)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = _Task(slots, shared)
        for batch in batches:
            for block in _blocks(batch):
                task.read(*block)
                if task.full():
                    yield from task.runs()
        yield from task.runs(everything=True)

    return saved(texts.mapInArrow(read, _RUNS).groupBy("slot").applyInArrow(_merge(least, shared), _COUNTS), "phrase_counts")


def find_phrases(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase occurs ``a`` times. Of the ways to cut it in two, the one with the
    lowest score 2,000,000 * a / (l + r) counts, ``l`` and ``r`` being how often
    the parts occur; ``n`` is the number of words in the language.
    """
    counts = count_phrases(docs, least)
    # The counts grow with the corpus and are far larger in memory than as files: they are joined by sorting, never broadcast.
    phrases = counts.where(F.size("words") > 1).select("words", F.col("n").alias("a"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "*", F.slice("words", 1, F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, F.size("words")).alias("right"))
    left = counts.select(F.col("words").alias("left"), F.col("n").alias("l"), "lang").hint("merge")
    right = counts.select(F.col("words").alias("right"), F.col("n").alias("r")).hint("merge")
    score = F.expr("CAST(CAST(a AS DECIMAL(20, 0)) * 2000000 div (CAST(l AS DECIMAL(20, 0)) + r) AS BIGINT)")
    scored = cuts.join(left, "left").join(right, "right").groupBy("words", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"), F.max("lang").alias("lang"))

    inner = phrases.where(F.size("words") > 2).select("words", "a", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size")).select(
        "words", "a", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at"))
    covering = inner.groupBy(F.slice("words", F.col("at"), F.col("size")).alias("words")).agg(F.max("a").alias("longer"))
    kept = scored.join(covering.hint("merge"), "words", "left").where(
        f"longer IS NULL OR 100 * CAST(longer AS DECIMAL(20, 0)) < {COVERED} * CAST(a AS DECIMAL(20, 0))")

    # The best of each share first: no language passes through one task whole.
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("score").desc(), F.col("a").desc()]
    kept = kept.select("lang", "words", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("words"), F.lit(shares)).alias("share"))
    best = saved(kept.withColumn("place", F.rank().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("place") <= top)
                 .drop("share", "place"), "best_phrases")
    texts = counts.where(F.size("words") == 1).select(F.col("words")[0].alias("hash"), "word")
    named = (best.select("words", F.posexplode("words").alias("at", "hash")).join(texts.hint("merge"), "hash").groupBy("words")
             .agg(F.array_join(F.array_sort(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase")))
    words = counts.where(F.size("words") < 2).groupBy("lang").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, F.col("phrase")))
    return (best.join(named.hint("merge"), "words").join(words, "lang").withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
