"""Semantics on small hand-built tables: ordering, ties, NULLs and empty inputs."""

import datetime as dt

from builders import cme, flare, land, storm

from heliofeed.plans import exports, live, marts, raw


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_newest_reading_wins_not_highest(spark, tmp_path):
    base = land(spark, str(tmp_path / "l"), storms=[
        storm(1, 0, "S", [("2026-01-10T00:00Z", 8.0), ("2026-01-10T03:00Z", 3.0)]),
        storm(1, 1, "T", [("2026-01-10T03:00Z", 6.0)]),
    ])
    out = marts.aurora_outlook(spark, base, now="2026-01-11T00:00:00Z").collect()
    assert len(out) == 1
    # Two readings at 03:00: the greater kp_id ("T-kp-0" > "S-kp-1") wins the tie.
    assert (out[0]["gst_id"], out[0]["last_kp_index"], out[0]["aurora_chance"]) == ("T", 6.0, "moderate")


def test_no_readings_gives_empty_outlook_and_null_snapshot(spark, tmp_path):
    base = land(spark, str(tmp_path / "l"), storms=[storm(1, 0, "S", None), storm(1, 1, "T", [])])
    assert marts.aurora_outlook(spark, base).count() == 0
    out = str(tmp_path / "pub")
    assert exports.export_outlook_snapshot(spark, base, out=out).count() == 0
    text = spark.read.text(f"{out}/aurora_forecast").collect()
    assert [r["value"] for r in text] == ["null"]


def test_snapshot_is_one_object_with_nulls_written(spark, tmp_path):
    base = land(spark, str(tmp_path / "l"), storms=[storm(1, 0, "S", [("2026-01-10T01:02Z", None)])])
    out = str(tmp_path / "pub")
    exports.export_outlook_snapshot(spark, base, now="2026-01-11T00:00:00Z", out=out)
    (line,) = [r["value"] for r in spark.read.text(f"{out}/aurora_forecast").collect()]
    assert line == ('{"gst_id":"S","last_observed_time":"2026-01-10T01:02:00","last_kp_index":null,"source":"s",'
                    '"aurora_chance":"low","calculated_at":"2026-01-11T00:00:00.000000+00:00"}')


def test_timeline_severity_ignores_class_and_keeps_missing_peak(spark, tmp_path):
    base = land(spark, str(tmp_path / "l"), flares=[
        flare(1, 0, "F1", classType="C8.2", peakTime="2026-01-10T01:00Z"),
        flare(1, 1, "F2", classType="M8.1", peakTime="2026-01-10T02:00Z"),
        flare(1, 2, "F3", classType=None, peakTime=None),
    ], cmes=[cme(1, 0, "C1", sourceLocation=""), cme(1, 1, "C2", sourceLocation="N10W20")])
    got = {r["event_id"]: r for r in marts.event_timeline(spark, base).collect()}
    assert got["F1"]["severity_score"] == 8.2 and got["F2"]["severity_score"] == 8.1
    assert got["F3"]["description"] is None and got["F3"]["rank"] == 5
    assert got["C1"]["description"] == "Coronal mass ejection"
    assert got["C2"]["description"] == "Coronal mass ejection from N10W20"


def test_trailing_window_is_eight_days_inclusive(spark, tmp_path):
    base = land(spark, str(tmp_path / "l"), flares=[
        flare(1, i, f"F{d}", beginTime=f"2024-01-{d:02d}T12:00Z") for i, d in enumerate([12, 13, 20, 21])])
    got = rows(marts.trailing_window_events(spark, base, as_of="2024-01-20").select("event_id"))
    assert got == [("F13",), ("F20",)]


def test_archive_merge_later_line_and_fresh_win(spark, tmp_path):
    # Made-up archive lines: A twice (the later wins), B, and a line with a blank id.
    lines = [(1, '{"event_id": "A", "event_type": "FLR", "event_time": "2026-01-01T00:00:00", "description": "old"}'),
             (2, '{"event_id": "B", "event_type": "CME", "event_time": "2026-01-02T00:00:00"}'),
             (3, '{"event_id": "A", "event_type": "FLR", "event_time": "2026-01-03T00:00:00", "description": "new"}'),
             (4, '{"event_id": "", "event_type": "GST"}')]
    base = land(spark, str(tmp_path / "l"), archive=lines,
                cmes=[cme(1, 0, "B", startTime="2026-01-05T00:00Z"), cme(1, 1, "C", startTime="2026-01-04T00:00Z")])
    got = {r["event_id"]: r for r in exports.export_timeline_archive(spark, base, out=str(tmp_path / "o")).collect()}
    assert sorted(got) == ["A", "B", "C"]
    assert got["A"]["description"] == "new" and got["B"]["event_time"] == "2026-01-05T00:00:00"
    assert [got[k]["rank"] for k in ("B", "C", "A")] == [1, 2, 3]
    written = spark.read.text(str(tmp_path / "o" / "timeline")).collect()
    assert len(written) == 3 and all('"severity_score":null' in r["value"] for r in written)


def test_missing_archive_reads_as_empty(spark, tmp_path):
    base = land(spark, str(tmp_path / "l"), flares=[flare(1, 0, "F1", peakTime="2026-01-10T01:00Z")])
    assert exports.archive_scan(spark, base).count() == 0
    assert rows(exports.export_timeline_archive(spark, base, out=str(tmp_path / "o")).select("event_id")) == [("F1",)]


def test_outlook_falls_back_to_stored_reading(spark, tmp_path):
    received = dt.datetime(2026, 1, 10, 4, 0, tzinfo=dt.timezone.utc)
    live_rows = [{"reading_id": 1, "metric": "kp", "observed_time": dt.datetime(2026, 1, 10, 3, 0), "value": 7.0,
                  "source": "estimated", "received_at": received}]
    with_live = land(spark, str(tmp_path / "a"), live=live_rows,
                     storms=[storm(1, 0, "S", [("2026-01-10T00:00Z", 5.0)])])
    (row,) = live.outlook_with_fallback(spark, with_live, now="2026-01-10T05:00:00Z").collect()
    assert (row["origin"], row["kp"], row["aurora_chance"], row["age_minutes"], row["is_stale"]) == \
        ("live", 7.0, "high", 120, False)
    no_live = land(spark, str(tmp_path / "b"), storms=[storm(1, 0, "S", [("2026-01-10T00:00Z", 5.0)])])
    (row,) = live.outlook_with_fallback(spark, no_live, now="2026-01-10T05:00:00Z", max_age_minutes=60).collect()
    assert (row["origin"], row["kp"], row["age_minutes"], row["is_stale"]) == ("snapshot", 5.0, 300, True)
    empty = land(spark, str(tmp_path / "c"))
    assert live.outlook_with_fallback(spark, empty, now="2026-01-10T05:00:00Z").count() == 0


def test_shortened_kp_list_keeps_old_tail(spark, tmp_path):
    base = land(spark, str(tmp_path / "l"), storms=[
        storm(1, 0, "S", [("2026-01-10T00:00Z", 2.0), ("2026-01-10T03:00Z", 3.0), ("2026-01-10T06:00Z", 4.0)]),
        storm(2, 0, "S", [("2026-01-10T00:00Z", 2.33), ("2026-01-10T03:00Z", 3.33)]),
    ])
    got = rows(raw.raw_kp_upsert(spark, base).select("kp_id", "kpIndex"))
    assert got == [("S-kp-0", 2.33), ("S-kp-1", 3.33), ("S-kp-2", 4.0)]


def test_only_whole_json_objects_count_as_archive_lines(spark):
    from heliofeed import schemas
    from heliofeed.session import use_utc
    from heliofeed.sources.archive import archive_rows

    use_utc(spark)
    # Deliberately damaged lines, made up for the test.
    lines = ['{"event_id":"a"}', '{"event_id":"b"} trailing', '{"event_id":"c"}, 1', '{"event_id":"d","event_id":"e"}', "null", "[{}]"]
    df = spark.createDataFrame(list(enumerate(lines)), schemas.ARCHIVE_LINES)
    assert [(r.line_no, r.event_id) for r in archive_rows(df).orderBy("line_no").collect()] == [(0, "a"), (3, "e")]


def test_flare_magnitude_takes_decimal_numbers_only(spark):
    from heliofeed.functions import flare_magnitude

    classes = ["M2.3", "X12", "M", "M2.3f", "M2.3D", "MNaN", "MInfinity", None]
    df = spark.createDataFrame([(c,) for c in classes], "c string").select(flare_magnitude("c").alias("m"))
    assert [r.m for r in df.collect()] == [2.3, 12.0, None, None, None, None, None, None]
