"""Approximate answers stay within their stated error."""

import math

import duckdb
from pyspark.sql import functions as F

from heliofeed.plans import analytics, monitoring


def test_daily_distinct_events_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    got = {(r["feed"], r["day"]): r["approx_events"] for r in monitoring.approx_daily_distinct_events(spark, base).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    exact = {}
    for feed, table, key in [("FLR", "flare_pulls", "flrID"), ("CME", "cme_pulls", "activityID"),
                             ("GST", "storm_pulls", "gstID")]:
        for day, n in con.execute(f"SELECT CAST(pulled_at AS DATE), count(DISTINCT {key}) "
                                  f"FROM read_parquet('{base}/{table}.parquet') GROUP BY 1").fetchall():
            exact[(feed, day)] = n
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_speed_quantiles_have_allowed_ranks(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    pulls = analytics.landing.read_cme_pulls(spark, base)
    speeds = analytics.best_analyses(pulls).where(F.col("speed").isNotNull()).select("cme_id", "speed")
    months = analytics.R.merged_cmes(pulls, ["startTime"]).select(
        F.col("activityID").alias("cme_id"), F.substring("startTime", 1, 7).alias("month"))
    by_month = {}
    for r in speeds.join(months, "cme_id").collect():
        by_month.setdefault(r["month"], []).append(r["speed"])
    for r in analytics.cme_speed_quantiles(spark, base).collect():
        values = sorted(by_month[r["month"]])
        n = len(values)
        assert r["n"] == n
        for q, got in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(abs(rank - target) <= slack for rank in ranks)
