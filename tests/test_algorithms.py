"""Distributed algorithms checked against brute-force Python on small built rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from heliofeed.operators.ranking import global_rank
from heliofeed.plans.alerts import covering_blocks
from heliofeed.plans.analytics import connected_components, nearest_targets
from heliofeed.sources.archive import archive_rows


def test_global_rank_matches_sort(spark):
    rng = random.Random(7)
    data = [(i, rng.choice([None, rng.randint(0, 20)])) for i in range(500)]
    df = spark.createDataFrame(data, "id long, t long").repartition(7)
    ranked = {r["id"]: r["rank"] for r in global_rank(df, [F.col("t").desc_nulls_last(), F.col("id")]).collect()}
    expected = sorted(data, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [ranked[i] for i, _ in expected] == list(range(1, 501))


def test_nearest_target_matches_brute_force(spark):
    rng = random.Random(3)
    times = [rng.randint(-2000, 2000) for _ in range(300)] + [5000]
    targets = [(f"s{i:02d}", rng.randint(-2000, 2000)) for i in range(60)] + [("s99", times[0]), ("s98", times[0])]
    at = spark.createDataFrame([(t,) for t in times], "t_us long")
    tg = spark.createDataFrame(targets, "tid string, t_us long")
    for tolerance in (0, 25, 100):
        got = {r.t_us: (r.target_us, r.target_id) for r in nearest_targets(at, tg, tolerance).collect()}
        want = {t: min((abs(t - at), at, tid) for tid, at in targets)[1:] for t in times}
        assert got == {t: found for t, found in want.items() if abs(found[0] - t) <= tolerance}


def test_blocks_cover_each_minute_of_an_interval_once(spark):
    rng = random.Random(9)
    spans = [(first, first + rng.randint(-3, 49)) for first in (rng.randint(-200, 200) for _ in range(400))]
    rows = spark.createDataFrame(spans, "first long, end long").select(
        "first", "end", covering_blocks(F.col("first"), F.col("end"), 49).alias("blocks")).collect()
    for r in rows:
        minutes = sorted(m for b in r.blocks for m in range(b.block << b.level, (b.block + 1) << b.level))
        assert minutes == list(range(r.first, r.end))
        assert len(r.blocks) <= 2 * 6


def test_connected_components_match_brute_force(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "a"), ("x", "y"), ("y", "z"), ("z", "w")]
    nodes = sorted({n for e in edges for n in e} | {"lonely"})
    got = {r["node"]: r["label"] for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(members) for members in groups.values() for n in members}
    assert got == want


def test_archive_lines_are_read_tolerantly(spark):
    # Archive lines made up for the test: valid, truncated, null, array, unknown field, odd spacing.
    lines = [
        (1, '{"event_id": "A", "event_type": "FLR", "event_time": "2026-01-01T00:00:00", "severity_score": 2.5}'),
        (2, '{"event_id": "B", "event_type": "CME", "event_time": "2026-01-0'),
        (3, "null"),
        (4, '[{"event_id": "C"}]'),
        (5, '{"event_id":"D","extra":{"x":1},"description":"Caf\\u00e9 "}'),
        (6, '{"Event_id": "E"}'),
    ]
    got = {r["line_no"]: r for r in archive_rows(spark.createDataFrame(lines, "line_no long, line string")).collect()}
    assert sorted(got) == [1, 5, 6]
    assert got[1]["severity_score"] == 2.5 and got[1]["event_time"] == "2026-01-01T00:00:00"
    assert got[5]["description"] == "Café " and got[5]["event_type"] is None
    assert got[6]["event_id"] is None


def test_episode_buckets_match_sequential_gaps(spark, tmp_path):
    from heliofeed.plans.live import aurora_episodes

    rng = random.Random(11)
    start = dt.datetime(2026, 1, 1)
    readings, rid = [], 0
    for _ in range(300):
        rid += 1
        t = start + dt.timedelta(minutes=rng.randint(0, 20000))
        readings.append((rid, "kp", t, float(rng.choice([3, 5, 5.33, 6, 7, 8])), "estimated",
                         t.replace(tzinfo=dt.timezone.utc) + dt.timedelta(minutes=5)))
    base = tmp_path / "land"
    spark.createDataFrame(readings, "reading_id long, metric string, observed_time timestamp_ntz, value double, "
                                    "source string, received_at timestamp") \
        .write.parquet(str(base / "live_readings.parquet"))
    got = sorted((r["episode_start"], r["episode_end"], r["n_readings"]) for r in
                 aurora_episodes(spark, str(base)).collect())
    latest = {}
    for r in readings:
        key = (r[2], r[4])
        if key not in latest or (r[5], r[0]) > (latest[key][5], latest[key][0]):
            latest[key] = r
    kept = sorted(r[2] for r in latest.values() if r[3] >= 5)
    want, cur = [], None
    for t in kept:
        if cur and (t - cur[1]) <= dt.timedelta(minutes=180):
            cur = (cur[0], t, cur[2] + 1)
        else:
            if cur:
                want.append(cur)
            cur = (t, t, 1)
    want.append(cur)
    assert got == want
