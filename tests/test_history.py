"""Jobs over the whole history, against plain versions that follow the records one by one."""

import datetime as dt
import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from heliofeed.plans import backfill, exports, history, marts, months, raw

FEEDS = {"FLR": ("flare_pulls", "flrID"), "CME": ("cme_pulls", "activityID"), "GST": ("storm_pulls", "gstID")}
LANDING = ("pull_id", "pulled_at", "payload_pos")


def found(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def minute(text):
    return None if text is None else dt.datetime.strptime(text, "%Y-%m-%dT%H:%MZ")


def level(kp):
    return "high" if (kp or 0) >= 7 else "moderate" if (kp or 0) >= 5 else "low"


def landed(folder, feed):
    """Each landed record once, in the order of loading."""
    name, _ = FEEDS[feed]
    return [row for _, row in sorted({(r["pull_id"], r["payload_pos"]): r for r in table(folder, name)}.items())]


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_compacted_history_replays_alike(spark, folder, tmp_path):
    expected = []
    for feed, (_, key) in FEEDS.items():
        last = {}
        for row in landed(folder, feed):
            record = {k: v for k, v in row.items() if k not in LANDING}
            if row[key] not in last or last[row[key]] != record:
                expected.append((feed, row["pull_id"], row["payload_pos"], row[key]))
            last[row[key]] = record
    out = str(tmp_path / "kept")
    assert found(history.compact_landing_history(spark, folder, out=out)) == sorted(expected, key=str)
    assert found(history.compact_landing_history(spark, out)) == sorted(expected, key=str)
    assert found(marts.event_timeline(spark, out)) == found(marts.event_timeline(spark, folder))


def test_published_outlooks(spark, folder):
    pulls = landed(folder, "GST")
    live = [r for r in table(folder, "live_readings") if r["metric"] == "kp" and r["value"] is not None]
    expected = []
    for run in table(folder, "pull_log"):
        if run["feed"] != "GST" or run["status"] != "ok":
            continue
        kp = {}
        for row in pulls:
            if row["pull_id"] <= run["pull_id"]:
                for i, reading in enumerate(row["allKpIndex"] or []):
                    kp[f"{row['gstID']}-kp-{i}"] = (minute(reading["observedTime"]) or dt.datetime.min, reading)
        at = run["pulled_at"]
        stored = [None, None, None, None]
        if kp:
            time, _, reading = max((time, key, reading) for key, (time, reading) in kp.items())
            time = minute(reading["observedTime"])
            age = None if time is None else int((at.replace(tzinfo=None) - time).total_seconds() // 60)
            stored = [time, reading["kpIndex"], level(reading["kpIndex"]), age]
        known = [r for r in live if r["received_at"] <= at]
        newest = max(known, key=lambda r: (r["observed_time"], r["received_at"], r["reading_id"])) if known else None
        now = [newest["observed_time"], newest["value"], level(newest["value"])] if newest else [None] * 3
        expected.append((run["pull_id"], *stored, *now))
    assert found(history.outlook_publication_history(spark, folder).drop("pulled_at")) == sorted(expected, key=str)


def test_causes_of_storms(spark, folder):
    merged = {feed: {row[FEEDS[feed][1]]: row for row in landed(folder, feed)} for feed in FEEDS}
    links = defaultdict(set)
    for event, _, linked in (tuple(r) for r in history.linked_pairs(spark, folder).collect()):
        links[event].add(linked)
        links[linked].add(event)
    speeds = {r.cme_id: r.speed for r in history.best_analyses(spark.read.parquet(f"{folder}/cme_pulls.parquet")).collect()}

    def strength(flare):
        kind = merged["FLR"][flare]["classType"] or ""
        try:
            return -"ABCMX".index(kind[0]), 0, -float(kind[1:]), flare
        except ValueError:
            return -"ABCMX".index(kind[0]), 1, 0, flare

    expected = []
    for storm, row in merged["GST"].items():
        cmes = links[storm] & merged["CME"].keys()
        flares = {flare for cme in cmes for flare in links[cme] & merged["FLR"].keys()}
        fast = min(((-speeds[c], c) for c in cmes if speeds.get(c) is not None), default=(None, None))
        strong = min((strength(f) for f in flares if (merged["FLR"][f]["classType"] or "?")[0] in "ABCMX"), default=(None,))[-1]
        expected.append((storm, minute(row["startTime"]), len(cmes), len(flares), fast[1], None if fast[0] is None else -fast[0],
                         strong, merged["FLR"][strong]["classType"] if strong else None))
    assert found(history.storm_causes(spark, folder)) == sorted(expected, key=str)


def usable(folder):
    """Records of usable responses with their place, in the order of requests."""
    for row in sorted(table(folder, "feed_responses"), key=lambda r: r["response_id"]):
        try:
            body = json.loads(row["body"] or "") if row["http_status"] == 200 else None
        except ValueError:
            continue
        if isinstance(body, list):
            yield row, body


def test_schema_of_responses(spark, folder):
    seen = defaultdict(list)

    def walk(feed, response, path, value):
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        seen[feed, path, kind].append(response)
        for name, inner in value.items() if kind == "object" else ():
            walk(feed, response, f"{path}.{name}" if path else name, inner)
        for inner in value if kind == "array" else ():
            walk(feed, response, f"{path}[]", inner)

    for row, body in usable(folder):
        for value in body:
            walk(row["feed"], row["response_id"], "", value)
    report = backfill.feed_schema_report(spark, folder)
    assert found(report.drop("is_known")) == sorted(((*key, len(ids), min(ids), max(ids)) for key, ids in seen.items()), key=str)
    known = {(r.feed, r.path): r.is_known for r in report.collect()}
    assert all(known.get(key, wanted) == wanted for key, wanted in {
        ("FLR", ""): True, ("FLR", "flrID"): True, ("FLR", "instruments[].displayName"): True, ("FLR", "reviewState"): False,
        ("CME", "cmeAnalyses[].enlilList[].kp_90"): True, ("CME", "cmeAnalyses[].instruments"): False,
        ("GST", "allKpIndex[].source"): True, ("GST", "sentNotifications"): True}.items())


def test_pulls_and_responses_load_in_the_order_taken(spark, folder, tmp_path):
    latest = {}
    for feed, (_, key) in FEEDS.items():
        records = [((r["pulled_at"].timestamp(), 1, r["pull_id"], r["payload_pos"]), r[key], "pull") for r in landed(folder, feed)]
        records += [((row["requested_at"].timestamp(), 0, row["response_id"], i), record[key], "response")
                    for row, body in usable(folder) if row["feed"] == feed for i, record in enumerate(body) if isinstance(record, dict)]
        latest |= {event: origin for _, event, origin in sorted(records)}
    work = str(tmp_path / "w")
    published = backfill.full_history_refresh(spark, folder, warehouse=work)
    origins = {r.event_id: r.origin for r in published.collect()}
    old = {r.event_id for r in exports.archive_current_rows(spark, folder).collect()}
    assert origins == {event: "archive" for event in old} | latest
    assert found(backfill.full_history_refresh(spark, folder, warehouse=work)) == found(published)


def test_archive_by_month(spark, folder, tmp_path):
    old = {r.event_id: tuple(r)[2:] for r in exports.archive_current_rows(spark, folder).collect()}
    new = {r.event_id: tuple(r)[1:5] for r in exports.export_timeline_archive(spark, folder).collect()}
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for event, record in new.items():
        month, before = (record[1] or "")[:7] or None, old.get(event)
        counts[month][0] += 1
        if before is None or ((before[1] or "")[:7] or None) != month:
            counts[month][1] += 1
            if before is not None:
                counts[(before[1] or "")[:7] or None][2] += 1
        elif before != record:
            counts[month][3] += 1
    out = str(tmp_path / "months")
    assert found(months.publish_archive_months(spark, folder, out=out)) == sorted(((m, *c) for m, c in counts.items()), key=str)
    published = months.archive_months(spark, out)
    assert {r.event_id: tuple(r)[1:5] for r in published.rows().collect()} == new
    assert published.merge(exports.published_archive(spark, folder)) == []

    # An event that moves to another month is in the new one alone; its old month can become empty.
    moved = next(event for event, record in new.items() if record[1])
    one = spark.createDataFrame([(moved, "FLR", "1999-01-01T00:00:00", "moved", None)], published.rows().drop("month").schema)
    assert set(published.merge(one)) == {"1999-01", new[moved][1][:7]}
    again = spark.createDataFrame([(moved, "FLR", None, "moved", None)], one.schema)
    published.merge(again)
    assert published.rows(["1999-01"]).count() == 0 and published.rows().count() == len(new)


def test_mistyped_fields_cost_no_other_value(spark, tmp_path):
    # Made up for the test: a response with numbers, text and objects where others are expected.
    body = [{"flrID": "A", "activeRegionNum": 13000.0, "versionId": "x", "note": {"a": 1}, "classType": "M1.0"}, 7, None, {"flrID": "B", "versionId": 2}]
    row = [(1, "FLR", dt.datetime(2026, 1, 1), 200, json.dumps(body)), (2, "FLR", dt.datetime(2026, 1, 1), 200, json.dumps(body[:1])[:-1] + '],"b":[2]')]
    spark.createDataFrame(row, "response_id long, feed string, requested_at timestamp, http_status int, body string") \
        .write.parquet(str(tmp_path / "feed_responses.parquet"))
    backfill.load_feed_responses(spark, str(tmp_path), warehouse=str(tmp_path / "w"))
    stored = raw.stored_rows(raw.TableStore(spark, str(tmp_path / "w")), "raw_flr")
    assert found(stored.select("flrID", "activeRegionNum", "versionId", "note", "classType", "_pull_id")) == [
        ("A", 13000, None, '{"a":1}', "M1.0", 1), ("B", None, 2, None, None, 1)]
