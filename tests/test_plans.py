"""Plan checks: batch jobs stay in the JVM (no Python UDF stages) and scans read only needed columns."""

import contextlib
import io

import pytest

from heliofeed.plans import analytics, exports, live, marts, monitoring, raw, staging
from heliofeed.sources import landing

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_JOBS = [
    raw.flare_record_rows, raw.cme_impact_rows, raw.kp_reading_rows, raw.payload_duplicate_keys,
    raw.keyless_records, raw.load_change_counts, raw.raw_flares_as_of, raw.impact_batch_parents,
    staging.stage_flares, staging.stage_cme_runs, staging.stage_cme_impacts, staging.stage_kp,
    marts.trailing_window_events, exports.archive_scan, exports.archive_current_rows,
    exports.archive_revision_report, exports.archive_summary, exports.day_detail,
    live.live_reading_dedup, live.live_conditions, live.outlook_with_fallback, live.aurora_episodes,
    live.kp_daily_max, monitoring.pull_health, monitoring.record_revisions, monitoring.late_first_sightings,
    monitoring.withdrawn_events, monitoring.submission_latency, monitoring.approx_daily_distinct_events,
    analytics.active_region_activity, analytics.storm_kp_summary, analytics.top_storms,
    analytics.cme_best_analysis, analytics.earth_arrival_forecasts, analytics.arrival_forecast_verification,
    analytics.flare_class_monthly_rollup, analytics.impact_location_counts, analytics.cme_speed_quantiles,
    analytics.linked_event_pairs, analytics.cme_transit_times,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda f: f.__name__)
def test_no_python_stage(spark, data_dir, job):
    text = plan_text(job(spark, f"{data_dir}/sf0.001"))
    assert not [n for n in PYTHON_NODES if n in text]


def test_timeline_scans_read_only_needed_columns(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    text = plan_text(marts.fresh_timeline(landing.read_flare_pulls(spark, base), landing.read_cme_pulls(spark, base),
                                          landing.read_storm_pulls(spark, base)))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert len(schemas) == 3
    flare_scan = next(line for line in schemas if "classType" in line)
    # Notes, links and nested JSON fields of flares are never read for the timeline.
    assert "note" not in flare_scan and "linkedEvents" not in flare_scan and "instruments" not in flare_scan
    cme_scan = next(line for line in schemas if "sourceLocation" in line)
    assert "cmeAnalyses" not in cme_scan


def test_time_filter_reaches_the_scan(spark, data_dir):
    text = plan_text(raw.raw_flares_as_of(spark, f"{data_dir}/sf0.001", as_of="2026-06-01T00:00:00Z"))
    assert "PushedFilters: [IsNotNull(pulled_at), LessThanOrEqual(pulled_at" in text
