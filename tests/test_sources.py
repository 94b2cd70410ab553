"""Feed response files and array-form archives are read with fixed schemas."""

import json

import pytest

from heliofeed.sources import read_feed_responses, read_json_array_archive


def test_feed_responses_bind_by_name_and_keep_positions(spark, tmp_path):
    folder = tmp_path / "responses"
    folder.mkdir()
    # Made-up feed responses: keys in another order, an unknown key, and nested fields kept as text.
    (folder / "a.json").write_text(json.dumps([
        {"peakTime": "2026-01-01T00:10Z", "flrID": "F1", "unknown": 1, "beginTime": "2026-01-01T00:00Z",
         "instruments": "[{\"displayName\": \"X\"}]"},
        {"flrID": "F2", "beginTime": "2026-01-02T00:00Z"},
    ], indent=2))
    (folder / "b.json").write_text(json.dumps([{"flrID": "F3", "beginTime": "2026-01-03T00:00Z"}]))
    got = {r["flrID"]: r for r in read_feed_responses(spark, str(folder), "FLR").collect()}
    assert sorted(got) == ["F1", "F2", "F3"]
    assert got["F1"]["payload_pos"] == 0 and got["F2"]["payload_pos"] == 1 and got["F3"]["payload_pos"] == 0
    assert got["F1"]["peakTime"] == "2026-01-01T00:10Z" and got["F1"]["instruments"] == '[{"displayName": "X"}]'


def test_malformed_response_fails(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    (folder / "a.json").write_text('[{"flrID": "F1", "beginTime": ')  # made up: a truncated response
    with pytest.raises(Exception):
        read_feed_responses(spark, str(folder), "FLR").collect()


def test_array_archive(spark, tmp_path):
    path = tmp_path / "timeline.json"
    # Made-up archive in array form with a repeated id.
    path.write_text(json.dumps([{"event_id": "A", "event_time": "2026-01-01T00:00:00"},
                                {"event_id": "B", "severity_score": 2.5},
                                {"event_id": "A", "event_time": "2026-01-02T00:00:00"}], indent=2))
    rows = read_json_array_archive(spark, str(path)).rows.collect()
    assert [(r["line_no"], r["event_id"]) for r in rows] == [(0, "A"), (1, "B"), (2, "A")]
    assert rows[1]["severity_score"] == 2.5
    obj = tmp_path / "object.json"
    obj.write_text('{"event_id": "A"}')
    assert read_json_array_archive(spark, str(obj)).rows.count() == 0
    assert read_json_array_archive(spark, str(tmp_path / "missing.json")).rows.count() == 0


def test_date_slices_and_trailing_window():
    import datetime as dt

    from heliofeed.sources.feed_api import date_slices, trailing_window

    d = dt.date
    assert date_slices(d(2026, 1, 1), d(2026, 1, 10), 4) == [
        (d(2026, 1, 1), d(2026, 1, 4)), (d(2026, 1, 5), d(2026, 1, 8)), (d(2026, 1, 9), d(2026, 1, 10))]
    assert date_slices(d(2026, 1, 2), d(2026, 1, 1), 3) == []
    assert trailing_window("2024-01-20") == (d(2024, 1, 13), d(2024, 1, 20))


def test_trailing_window_fetch_reads_recorded_days(spark, tmp_path):
    from heliofeed.sources.feed_api import fetch_trailing_window

    # Made-up recorded responses: one storm on 2024-01-13 (in the window) and one on 2024-01-12 (outside).
    for day, key in [("2024-01-13", "S1"), ("2024-01-12", "S0")]:
        folder = tmp_path / "rec" / "feed=GST" / f"day={day}"
        folder.mkdir(parents=True)
        (folder / "part-00000.txt").write_text(json.dumps({"gstID": key, "startTime": f"{day}T00:00Z"}) + "\n")
    got = fetch_trailing_window(spark, "2024-01-20", feeds=("GST",), transport="recorded",
                                folder=str(tmp_path / "rec")).collect()
    assert [json.loads(r["record"])["gstID"] for r in got] == ["S1"]


def test_fetched_records_lose_against_later_pulls(spark, tmp_path):
    from builders import flare, land

    from heliofeed.plans import raw
    from heliofeed.sources.feed_api import as_landed, fetch_slices

    # Made-up recorded responses: one flare comes on both days, with another note.
    for day, note in [("2024-01-13", "first slice"), ("2024-01-14", "second slice")]:
        folder = tmp_path / "rec" / "feed=FLR" / f"day={day}"
        folder.mkdir(parents=True)
        records = [{"flrID": key, "note": note} for key in ("A", "B", "C")]
        (folder / "part-00000.txt").write_text("".join(json.dumps(r) + "\n" for r in records))
    fetched = fetch_slices(spark, "2024-01-13", "2024-01-14", feeds=("FLR",), transport="recorded", folder=str(tmp_path / "rec"))
    base = land(spark, str(tmp_path / "l"), flares=[flare(7, 0, "A", note="earlier pull"), flare(9, 0, "B", note="later pull")])
    pulls = spark.read.parquet(f"{base}/flare_pulls.parquet")
    merged = raw.merged_flares(pulls.unionByName(as_landed(fetched, "FLR", 8)))
    assert {r.flrID: r.note for r in merged.collect()} == {"A": "second slice", "B": "later pull", "C": "second slice"}


def test_http_transport_builds_request_and_parses_array(monkeypatch):
    import datetime as dt
    import io

    from heliofeed.sources import feed_api

    seen = {}

    class Response(io.BytesIO):
        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def fake_urlopen(url, timeout):
        seen["url"], seen["timeout"] = url, timeout
        # A made-up API response for the test.
        return Response(json.dumps([{"flrID": "F1"}, {"flrID": "F2"}]).encode())

    monkeypatch.setattr(feed_api.urllib.request, "urlopen", fake_urlopen)
    records = feed_api._http_records({"url": "https://api.example.test/feeds/", "api_key": "made-up-key"},
                                     "FLR", dt.date(2024, 1, 13), dt.date(2024, 1, 20))
    assert [r["flrID"] for r in records] == ["F1", "F2"]
    assert seen["url"] == ("https://api.example.test/feeds/FLR?startDate=2024-01-13&endDate=2024-01-20"
                           "&api_key=made-up-key")
    assert seen["timeout"] == 30.0
