"""Results worked out by hand on small tables, with ties, NULLs and parameters other than the defaults."""

import datetime as dt

from builders import cme, flare, land, storm

from heliofeed.plans import analytics, exports, monitoring


def day(n):
    return dt.date(2026, 1, n)


def pull(pull_id, feed, as_of, status="ok"):
    return {"pull_id": pull_id, "feed": feed, "as_of": day(as_of), "start_date": day(as_of) - dt.timedelta(7),
            "end_date": day(as_of), "status": status}


def found(df, *columns):
    """The chosen columns as text, in order."""
    rows = df.selectExpr(*(f"cast({c} as string)" for c in columns or df.columns)).collect()
    return sorted((tuple(r) for r in rows), key=str)


def test_pull_health_counts_days_of_the_whole_log(spark, tmp_path):
    base = land(spark, str(tmp_path), pull_log=[
        pull(1, "FLR", 11, "error"), pull(2, "FLR", 11), pull(3, "FLR", 13), pull(4, "CME", 12, "timeout")])
    assert found(monitoring.pull_health(spark, base)) == [
        ("CME", "1", "0", "1", "0", "3", "2026-01-12", "2026-01-12"),
        ("FLR", "3", "2", "1", "1", "1", "2026-01-11", "2026-01-13")]


def test_withdrawn_events_miss_the_newest_pull_of_their_date(spark, tmp_path):
    base = land(spark, str(tmp_path), pull_log=[pull(10, "FLR", 12), pull(11, "FLR", 13), pull(12, "FLR", 14, "error")], flares=[
        flare(10, 0, "gone"), flare(10, 1, "sent again"), flare(11, 0, "sent again"),
        flare(10, 2, "out of window", beginTime="2026-01-05T23:59Z")])
    assert found(monitoring.withdrawn_events(spark, base)) == [("gone", "FLR", "11", "10")]


def test_late_sightings_are_strictly_later_than_the_limit(spark, tmp_path):
    base = land(spark, str(tmp_path), flares=[  # all pulled on 2026-01-20 at 06:00
        flare(1, 0, "a"), flare(1, 1, "b", beginTime="2026-01-18T06:00Z"), flare(1, 2, "c", beginTime="2026-01-18T05:59Z")])
    assert found(monitoring.late_first_sightings(spark, base), "event_id", "delay_hours") == [("a", "246"), ("c", "48")]
    assert found(monitoring.late_first_sightings(spark, base, max_delay_hours=100), "event_id") == [("a",)]


def test_record_revisions_compare_whole_records(spark, tmp_path):
    base = land(spark, str(tmp_path), flares=[
        flare(1, 0, "a", versionId=1), flare(2, 0, "a", versionId=2), flare(2, 0, "a", versionId=2),
        flare(1, 1, "b"), flare(1, 1, "b"), flare(1, 2, "c", note=None), flare(2, 2, "c", note="")])
    assert found(monitoring.record_revisions(spark, base), "event_id", "n_pulls", "n_versions", "max_version", "changed") == [
        ("a", "2", "2", "2", "true"), ("b", "1", "0", None, "false"), ("c", "2", "0", None, "true")]


def test_submission_latency_takes_the_lower_median(spark, tmp_path):
    times = ["00:10", "00:30", "01:00", "01:40"]
    base = land(spark, str(tmp_path), flares=[
        *(flare(1, i, f"f{i}", submissionTime=f"2026-01-10T{t}Z") for i, t in enumerate(times)), flare(1, 9, "none")])
    assert found(monitoring.submission_latency(spark, base)) == [("FLR", "2026-01", "4", "30", "100")]


def test_active_regions_count_classes_and_cmes(spark, tmp_path):
    base = land(spark, str(tmp_path), flares=[
        flare(1, 0, "a", activeRegionNum=7, classType="C1.0"), flare(2, 0, "a", activeRegionNum=7, classType="M1.0"),
        flare(1, 1, "b", activeRegionNum=7, classType="X12"), flare(1, 2, "c", activeRegionNum=7), flare(1, 3, "d")],
        cmes=[cme(1, 0, "e", activeRegionNum=7, startTime="2026-01-12T00:00Z")])
    assert found(analytics.active_region_activity(spark, base)) == [
        ("7", "3", "0", "1", "1", "1", "2026-01-10 00:00:00", "2026-01-12 00:00:00")]


def test_storm_peaks_and_ranks_with_ties(spark, tmp_path):
    readings = [("2026-01-10T00:00Z", 5.0), ("2026-01-10T03:00Z", 7.0), ("2026-01-10T06:00Z", 7.0), ("2026-01-10T09:00Z", None)]
    base = land(spark, str(tmp_path), storms=[
        storm(1, 0, "a", readings), storm(1, 1, "b", None), storm(1, 2, "c", readings[1:2], startTime="2026-01-11T00:00Z"),
        storm(1, 3, "d", readings[:1])])
    summary = found(analytics.storm_kp_summary(spark, base), "gst_id", "n_readings", "n_valid", "kp_max", "peak_time")
    assert summary[:2] == [("a", "4", "3", "7.0", "2026-01-10 03:00:00"), ("b", "0", "0", None, None)]
    assert found(analytics.top_storms(spark, base, k=2), "rank", "gst_id") == [("1", "c"), ("2", "a")]


def test_analyses_runs_impacts_and_nearest_storm(spark, tmp_path):
    def impact(glancing):
        return [{"location": "Earth", "arrivalTime": "2026-01-12T00:00Z", "isGlancingBlow": glancing}]

    runs = [{"link": "r1", "estimatedShockArrivalTime": "2026-01-12T00:00Z", "kp_90": 5.0, "isEarthGB": True, "impactList": impact(True)},
            {"link": "r2", "kp_90": 7.0, "impactList": impact(False)}]
    analyses = [{"link": "a1", "isMostAccurate": True, "time21_5": "2026-01-10T10:00Z", "speed": 500.0},
                {"link": "a2", "isMostAccurate": True, "time21_5": "2026-01-10T12:00Z", "speed": 700.0, "enlilList": runs},
                {"link": "a3", "isMostAccurate": False, "time21_5": "2026-01-10T13:00Z", "speed": 900.0}]
    base = land(spark, str(tmp_path), cmes=[cme(1, 0, "c", cmeAnalyses=analyses), cme(1, 1, "none", cmeAnalyses=[])], storms=[
        storm(1, 0, "later", startTime="2026-01-12T05:00Z"), storm(1, 1, "earlier", startTime="2026-01-11T19:00Z")])
    assert found(analytics.cme_best_analysis(spark, base), "cme_id", "analysis_link", "speed") == [("c", "a2", "700.0")]
    assert found(analytics.earth_arrival_forecasts(spark, base)) == [("c", "2", "1", "2026-01-12 00:00:00", "7.0", "true")]
    assert found(analytics.impact_location_counts(spark, base)) == [("Earth", "2026-01", "2", "2", "1")]
    columns = ["enlil_link", "gst_id", "error_hours"]
    assert found(analytics.arrival_forecast_verification(spark, base), *columns) == [("r1", "earlier", "-5.0")]
    assert found(analytics.arrival_forecast_verification(spark, base, tolerance_hours=4), *columns) == [("r1", None, None)]


def test_calendar_and_day_of_the_archive(spark, tmp_path):
    # Made-up archive lines.
    events = [("a", "FLR", "03T01"), ("b", "CME", "03T02"), ("c", "CME", "02T00")]
    base = land(spark, str(tmp_path), archive=[
        (i, f'{{"event_id": "{e}", "event_type": "{kind}", "event_time": "2026-01-{t}:00:00"}}') for i, (e, kind, t) in enumerate(events)])
    assert found(exports.calendar_counts(spark, base)) == [
        ("2026-01-02", "1", "0", "1", "0"), ("2026-01-03", "2", "1", "1", "0")]
    assert found(exports.day_detail(spark, base), "rank", "event_id") == [("1", "b"), ("2", "a")]
    assert found(exports.day_detail(spark, base, day="2026-01-02", types=["CME"]), "rank", "event_id") == [("1", "c")]
    assert found(exports.day_detail(spark, base, types=["FLR"]), "event_id") == [("a",)]
