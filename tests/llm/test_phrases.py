"""Phrase counts and scores against a plain version with counters of tuples."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from heliofeed.llm import phrases

SCHEMA = "doc_id long, text string, lang string, words string, n long"


def invented():
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 3))) for _ in range(40)]
    fixed = [" ".join(draw.choices(words, k=4)) for _ in range(12)]
    rows = []
    for i in range(300):
        own = [draw.choice(fixed) if draw.random() < 0.3 else draw.choice(words) for _ in range(draw.randint(0, 80))]
        text = "".join(w + draw.choice([" ", " ", " ", "\t ", ", ", ".\n", "!"]) for w in own)
        rows.append((i, text.upper() if i % 7 == 0 else text, draw.choice(["en", "de", None, "und"]), "x", 1))
    odd = [(None, None, "en", "x", 1), (1, "", None, "x", 1), (2, " \t..,\n", "en", "x", 1), (3, "a\x00b a\x00b É", "e\nn", "x", 1),
           (4, "long " * 9000 + "x" * 400_000, "en", "x", 1)]
    return [*rows, rows[3], rows[3], *odd]


def plain(rows, least, top):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, own in counts.items():
        n = sum(c for words, c in own.items() if len(words) == 1)
        chosen = {words: c for words, c in own.items() if len(words) > 1 and c >= least}
        found = []
        for words, a in chosen.items():
            score, _, l, r = min((2_000_000 * a // (own[words[:k]] + own[words[k:]]), k, own[words[:k]], own[words[k:]])
                                 for k in range(1, len(words)))
            if not any(100 * c >= 80 * a and any(longer[i:i + len(words)] == words for i in range(len(longer) - len(words) + 1))
                       for longer, c in chosen.items() if len(longer) > len(words)):
                found.append((-score, -a, " ".join(words).encode(), l, r))
        out += [(lang, i + 1, phrase.decode(), -a, l, r, n, -score) for i, (score, a, phrase, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def test_equals_plain_counts(spark):
    rows = invented()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for top in (25, 2000):
        assert sorted(map(tuple, phrases.find_phrases(docs, 6, top).collect())) == plain(rows, 6, top)


def counted(rows):
    """Counts of one task, merged slot by slot."""
    task, batches = phrases._Task(3), []
    texts = pa.record_batch({"text": pa.array([r[1] for r in rows]), "lang": pa.array([r[2] for r in rows])})
    for start in range(0, len(rows), 10):
        for block in phrases._blocks(texts.slice(start, 10)):
            task.read(*block)
            if task.full():
                batches += task.runs()
    table = pa.Table.from_batches([*batches, *task.runs(everything=True)])
    slots = set(table.column("slot").to_pylist())
    merged = [phrases._merge(6)(table.filter(pc.equal(table.column("slot"), slot))).to_pylist() for slot in slots]
    return len(batches), sorted((tuple(r["words"]), r["n"]) for part in merged for r in part if r["words"] and r["word"] != "")


def test_bursts_and_spills_change_no_count(monkeypatch):
    rows = invented()[:300]
    runs, expected = counted(rows)
    assert runs == 0 and len(expected) > 100
    for limits in ({"ENTRIES": 500, "BURST": 20}, {"ENTRIES": 500, "BURST": 20, "WORDS": 30}):
        for name, value in limits.items():
            monkeypatch.setattr(phrases, name, value)
        runs, got = counted(rows)
        assert runs > 3 and got == expected


def test_runs_do_not_grow_with_the_number_of_shares():
    texts = pa.record_batch({"text": pa.array([r[1] for r in invented()[:300]] * 3), "lang": pa.array(["en"] * 900)})
    words = np.unique(np.concatenate([phrases._words(*block)[2] for block in phrases._blocks(texts)]))
    sizes = []
    for slots in (2, 60):
        task = phrases._Task(slots, np.append(np.uint64(0), words))
        for block in phrases._blocks(texts):
            task.read(*block)
        sizes.append(sum(len(row["hashes"]) + len(row["entries"]) for batch in task.runs(everything=True) for row in batch.to_pylist() if row["slot"] >= 0))
    assert sizes[1] < 2 * sizes[0]


def test_counts_are_never_broadcast(spark, capsys):
    phrases.find_phrases(spark.createDataFrame(invented(), SCHEMA), 6).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 2 and plan.count("BroadcastHashJoin") <= 1


def test_spilled_entries_are_sorted_and_counted():
    ids = np.array([1, 1, 2], np.uint64)
    trie = phrases.PhraseTrie()
    trie.add(ids, ids << np.uint64(40))
    words, counts = trie.spill(0)
    assert words[:2].tolist() == [[1, 2], [1, 2]] and counts.tolist() == [2, 1] and trie.size == 0


def test_empty_table(spark):
    assert phrases.find_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
