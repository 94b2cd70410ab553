"""Recorded responses, published versions and alerts, over small tables with results worked out by hand.

All responses, files and messages here are made up for the tests, cut and broken ones included.
"""

import datetime as dt
import json

from builders import cme, flare, land, storm
from heliofeed.plans import alerts, backfill, publications

NOW = dt.datetime(2026, 1, 20, 6, 0, tzinfo=dt.timezone.utc)


def responses(spark, folder, *rows):
    """Rows of (response_id, feed, http_status, body)."""
    table = [(i, feed, NOW, status, body) for i, feed, status, body in rows]
    spark.createDataFrame(table, "response_id long, feed string, requested_at timestamp, http_status int, body string") \
        .write.parquet(f"{folder}/feed_responses.parquet")
    return folder


def files(spark, folder, *rows):
    """Rows of (file_id, version_no, content)."""
    spark.createDataFrame(list(rows), "file_id long, version_no long, content string") \
        .write.parquet(f"{folder}/archive_files.parquet")
    return folder


def found(df):
    return {tuple(row) for row in df.collect()}


def event(key, description="d", **fields):
    return {"event_id": key, "event_type": "GST", "event_time": "2025-03-01T00:00:00", "description": description, **fields}


def test_later_response_wins_and_unusable_ones_load_nothing(spark, tmp_path):
    first = json.dumps([{"flrID": "A", "classType": "M1.0", "note": "n"}, {"flrID": "B"}])
    later = json.dumps([{"flrID": "A", "unknown": 1}])
    base = responses(spark, str(tmp_path / "in"), (1, "FLR", 200, first), (2, "FLR", 200, later), (3, "FLR", 200, first[:-3]),
                     (4, "FLR", 200, later + " x"), (5, "FLR", 503, later), (6, "FLR", None, None), (7, "FLR", 200, "{}"),
                     (8, "FLR", 200, "[]"))
    store = str(tmp_path / "store")
    for _ in range(2):
        assert found(backfill.load_feed_responses(spark, base, warehouse=store)) == {("raw_flr", 1, 1), ("raw_flr", 2, 1)}


def test_refresh_continues_the_newest_version(spark, tmp_path):
    base = responses(spark, str(tmp_path), (1, "GST", 200, json.dumps([{"gstID": "S", "startTime": "2025-05-01T03:00Z"}])))
    files(spark, base, (1, 1, json.dumps([event("lost")])), (2, 2, json.dumps([event("S", "old"), event("kept", severity_score=5)])))
    assert found(backfill.backfill_refresh(spark, base)) == {
        ("S", "GST", "2025-05-01T03:00:00", "Geomagnetic storm", None, 1),
        ("kept", "GST", "2025-03-01T00:00:00", "d", 5.0, 2)}


def test_versions_are_compared_and_lost_events_restored(spark, tmp_path):
    base = files(spark, str(tmp_path),
                 (1, 1, json.dumps([event("A", severity_score=5), event("B"), event(""), event(None), 7])),
                 (2, 3, json.dumps([event("A", "old")])), (3, 3, json.dumps([event("A", severity_score=5.0), event("C")], indent=2)),
                 (4, 4, json.dumps([event("A")])[:-1]))
    assert found(publications.archive_publication_diff(spark, base)) == {
        (1, "A", "added"), (1, "B", "added"), (3, "B", "dropped"), (3, "C", "added"), (4, "A", "dropped"), (4, "C", "dropped")}
    recovered = publications.archive_recovery(spark, base).select("event_id", "severity_score", "last_version_no", "restored")
    assert found(recovered) == {("A", 5.0, 3, True), ("B", None, 1, True), ("C", None, 3, True)}


def test_a_message_counts_each_event_once(spark, tmp_path):
    def sent(*times):
        return json.dumps([{"messageID": "m", "messageIssueTime": t} for t in times] + [{"messageID": ""}, {"messageID": 3}, 4])

    base = land(spark, str(tmp_path), flares=[flare(1, 0, "F", sentNotifications=sent("2026-01-10T02:00Z", "2026-01-10T01:00Z")),
                                              flare(1, 1, "G", sentNotifications=sent("2026-01-10T03:00Z") + " x")],
                storms=[storm(1, 0, "S", startTime="2026-01-09T23:30Z", sentNotifications=sent("2026-01-10T04:00Z"))])
    assert found(alerts.alert_messages(spark, base)) == {
        ("m", dt.datetime(2026, 1, 10, 1), 1, 0, 1, dt.datetime(2026, 1, 9, 23, 30), 90)}


def test_only_runs_completed_before_the_storm_warn_of_it(spark, tmp_path):
    runs = [("at the limit", "2026-01-09T12:00Z", "2026-01-11T00:00Z"), ("too far", "2026-01-01T00:00Z", "2026-01-11T00:01Z"),
            ("too late", "2026-01-10T00:00Z", "2026-01-10T00:00Z"), ("first", "2026-01-09T06:00Z", "2026-01-09T00:00Z"),
            ("no arrival", "2026-01-01T00:00Z", None)]
    analysis = {"link": "a", "enlilList": [{"link": n, "modelCompletionTime": c, "estimatedShockArrivalTime": a} for n, c, a in runs]}
    base = land(spark, str(tmp_path), cmes=[cme(1, 0, "C", cmeAnalyses=[analysis])],
                storms=[storm(1, 0, "S"), storm(1, 1, "alone", startTime="2026-02-01T00:00Z")])
    assert found(alerts.storm_warning_times(spark, base)) == {
        ("S", dt.datetime(2026, 1, 10), 2, dt.datetime(2026, 1, 9, 6), "first", 18.0),
        ("alone", dt.datetime(2026, 2, 1), 0, None, None, None)}


def test_a_state_that_returns_is_a_new_revision(spark, tmp_path):
    base = land(spark, str(tmp_path), flares=[
        flare(1, 0, "F", classType="M1.0"), flare(1, 1, "F", classType="M2"), flare(2, 0, "F", classType="M2"),
        flare(3, 0, "F"), flare(5, 0, "F", classType="M2")])
    assert found(alerts.event_change_history(spark, base)) == {
        ("F", 1, "FLR", None, "Class M2 solar flare", 2.0, 1, 3), ("F", 2, "FLR", None, None, None, 3, 5),
        ("F", 3, "FLR", None, "Class M2 solar flare", 2.0, 5, None)}
