"""Merges: last load wins, replay writes nothing, impact lists are replaced per run."""

import itertools
import os

import pytest
from builders import cme, flare, land

from heliofeed.operators.merge import latest_per_key
from heliofeed.plans import raw
from heliofeed.sinks import KeyedTable, TableStore

ROW = "k string, note string, version int, _pull_id bigint, _payload_pos bigint"
ORDER = ["_pull_id", "_payload_pos"]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def table(spark, path):
    return TableStore(spark, str(path)).keyed("t", spark.createDataFrame([], ROW).schema, "k", ORDER)


def merged(spark, path, *batches):
    for batch in batches:
        table(spark, path).merge(latest_per_key(spark.createDataFrame(batch, ROW), ["k"], ORDER))
    stored = table(spark, path)
    return rows(stored.rows().drop(stored.partition))


def test_later_load_wins_with_nulls(spark, tmp_path):
    assert merged(spark, tmp_path, [("a", "kept note", 2, 1, 0)], [("a", None, 1, 2, 0), ("b", "new", 1, 2, 1)]) == [
        ("a", None, 1, 2, 0), ("b", "new", 1, 2, 1)]


def test_upsert_keeps_untouched_keys_and_ignores_older_loads(spark, tmp_path):
    stored = [("a", "x", 1, 1, 0), ("b", "y", 1, 1, 1), ("c", "z", 1, 1, 2)]
    batch = [("a", None, 2, 3, 0), ("d", "new", 1, 3, 1), ("a", "older", 1, 2, 5), ("c", "stale", 1, 0, 9)]
    assert merged(spark, tmp_path, stored, batch) == [
        ("a", None, 2, 3, 0), ("b", "y", 1, 1, 1), ("c", "z", 1, 1, 2), ("d", "new", 1, 3, 1)]


def test_duplicate_key_in_one_payload_keeps_later_position(spark):
    batch = spark.createDataFrame([("a", "first", 1, 5, 0), ("a", "second", 2, 5, 3), ("a", "second", 2, 5, 3)], ROW)
    out = latest_per_key(batch, ["k"], ["_pull_id", "_payload_pos"])
    assert rows(out) == [("a", "second", 2, 5, 3)]


def test_any_load_order_and_replay_give_one_table(spark, tmp_path):
    pulls = [
        [("a", "v1", 1, 1, 0), ("b", "v1", 1, 1, 1)],
        [("a", "v2", 2, 2, 0), ("c", "v1", 1, 2, 1)],
        [("b", None, 3, 3, 0)],
    ]
    for n, order in enumerate(itertools.permutations(range(3))):
        assert merged(spark, tmp_path / f"w{n}", *[pulls[i] for i in (*order, order[0])]) == [
            ("a", "v2", 2, 2, 0), ("b", None, 3, 3, 0), ("c", "v1", 1, 2, 1)]


def test_missing_table_reads_empty_with_schema(spark, tmp_path):
    stored = table(spark, tmp_path / "none")
    assert not stored.exists() and stored.rows().count() == 0
    assert stored.rows().columns == ["k", "note", "version", "_pull_id", "_payload_pos", "part"]


def files(path):
    """Every data file of a table with its time, by partition."""
    return {part: {(name, os.stat(f"{path}/{part}/{name}").st_mtime_ns) for name in os.listdir(f"{path}/{part}")}
            for part in os.listdir(path) if "=" in part}


def test_one_pull_rewrites_its_months_alone(spark, tmp_path):
    months = [f"2026-0{i}-05T00:00:00-FLR-1" for i in (1, 2, 3)]
    first = land(spark, str(tmp_path / "a"), flares=[flare(1, i, key) for i, key in enumerate(months)])
    later = land(spark, str(tmp_path / "b"), flares=[flare(2, 0, months[1], note="new"), flare(2, 1, "2026-02-07T00:00:00-FLR-2")])
    work = str(tmp_path / "w")
    raw.load_flare_feed(spark, first, warehouse=work)
    before = files(f"{work}/raw_flr")
    got = {r.flrID: r.note for r in raw.load_flare_feed(spark, later, warehouse=work).collect()}
    after = files(f"{work}/raw_flr")
    assert got == {months[0]: None, months[1]: "new", months[2]: None, "2026-02-07T00:00:00-FLR-2": None}
    assert {part for part in after if before.get(part) != after[part]} == {"part=2026-02"}
    for again in (first, later):
        raw.load_flare_feed(spark, again, warehouse=work).collect()
        assert files(f"{work}/raw_flr") == after


def test_interrupted_replacement_is_completed(spark, tmp_path, monkeypatch):
    old = [("2026-01-x", "old", 1, 1, 0), ("2026-01-y", "kept", 1, 1, 1)]
    merged(spark, tmp_path, old)
    # Made up for the test: the job ends when the old partition is gone and the new one not yet in place.
    stopped = table(spark, tmp_path)
    monkeypatch.setattr(KeyedTable, "_put", lambda self, rows: os.rename(f"{self.path}/part=2026-01", tmp_path / "gone"))
    stopped.merge(spark.createDataFrame([("2026-01-x", "new", 1, 2, 0)], ROW))
    monkeypatch.undo()
    assert merged(spark, tmp_path, [("2026-02-z", "later", 1, 3, 0)]) == [
        ("2026-01-x", "new", 1, 2, 0), ("2026-01-y", "kept", 1, 1, 1), ("2026-02-z", "later", 1, 3, 0)]


def test_prepared_partitions_of_a_failed_load_are_dropped(spark, tmp_path):
    table(spark, tmp_path).stage(spark.createDataFrame([("2026-01-x", "failed", 1, 1, 0)], ROW))
    assert merged(spark, tmp_path, [("2026-02-z", "later", 1, 3, 0)]) == [("2026-02-z", "later", 1, 3, 0)]


def impacts(*places):
    return [{"location": place} for place in places]


def runs(**lists):
    return [{"link": "a", "enlilList": [{"link": run, "impactList": found} for run, found in lists.items()]}]


def stored_impacts(spark, tmp_path, *batches):
    for n, batch in enumerate(batches):
        base = land(spark, str(tmp_path / f"l{n}"), cmes=batch)
        stored = raw.raw_cme_impacts_replace(spark, base, warehouse=str(tmp_path / "w"))
    return sorted((r.enlil_link, r.impact_pos, r.location) for r in stored.collect())


def test_impacts_are_replaced_per_run(spark, tmp_path):
    """Repeated impacts stay, a list that landed twice counts once, and runs without a new list keep theirs."""
    again = cme(2, 0, "C", cmeAnalyses=runs(r1=impacts("p", "p", "q"), r2=[], r3=None))
    assert stored_impacts(spark, tmp_path, [cme(1, 0, "C", cmeAnalyses=runs(r1=impacts("x", "y"), r2=impacts("z"), r3=impacts("w")))],
                          [again, again]) == [("r1", 0, "p"), ("r1", 1, "p"), ("r1", 2, "q"), ("r2", 0, "z"), ("r3", 0, "w")]


def test_older_impact_lists_are_ignored(spark, tmp_path):
    assert stored_impacts(spark, tmp_path, [cme(4, 0, "C", cmeAnalyses=runs(r1=impacts("new")))],
                          [cme(3, 0, "C", cmeAnalyses=runs(r1=impacts("old"), r2=impacts("z")))]) == [("r1", 0, "new"), ("r2", 0, "z")]


@pytest.mark.parametrize("batch", [[], [cme(2, 0, "C", cmeAnalyses=None)]])
def test_runs_that_do_not_come_again_keep_their_impacts(spark, tmp_path, batch):
    assert stored_impacts(spark, tmp_path, [cme(1, 0, "C", cmeAnalyses=runs(r1=impacts("x")))], batch) == [("r1", 0, "x")]
