"""Marts: the aurora outlook and the event timeline, and the full transform.

The outlook is the newest Kp reading across all storms (not the highest),
ties to the greatest kp_id, with its visibility level and build time. The
timeline is every merged flare, CME and storm in one schema, newest first.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeed import schemas
from heliofeed.functions import (
    aurora_level,
    describe_cme,
    describe_flare,
    describe_storm,
    feed_time_valid,
    flare_magnitude,
    parse_feed_time,
)
from heliofeed.operators.ranking import global_rank
from heliofeed.plans import raw as R
from heliofeed.plans import staging as S
from heliofeed.session import ensure_checkpoint_dir, run_dir
from heliofeed.sinks import TableStore
from heliofeed.sources import landing


def instant(value) -> Column:
    """A UTC instant parameter (datetime or ISO text) as a TIMESTAMP literal."""
    if isinstance(value, Column):
        return value.cast("timestamp")
    if isinstance(value, datetime):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp")


def latest_pulled_at(*pulls: DataFrame) -> Column:
    """The newest landing instant among ``pulls``, as a scalar subquery."""
    stamps = pulls[0].select("pulled_at")
    for p in pulls[1:]:
        stamps = stamps.unionByName(p.select("pulled_at"))
    return stamps.agg(F.max("pulled_at")).scalar()


def newest_reading(kp: DataFrame) -> DataFrame:
    """The one staged Kp reading with the greatest observed time (NULL last), ties to greatest kp_id."""
    return kp.orderBy(F.col("observed_time").desc_nulls_last(), F.col("kp_id").desc()).limit(1)


def aurora_outlook_from(stg_kp: DataFrame, now: Column) -> DataFrame:
    newest = newest_reading(stg_kp)
    return newest.select(
        "gst_id",
        F.col("observed_time").alias("last_observed_time"),
        F.col("kp_index").alias("last_kp_index"),
        "source",
        aurora_level("kp_index").alias("aurora_chance"),
        now.cast("timestamp").alias("calculated_at"),
    )


def event_timeline_from(stg_flares: DataFrame, stg_cmes: DataFrame, stg_storms: DataFrame) -> DataFrame:
    """Union of the three feeds; nothing is removed as a duplicate."""
    flares = stg_flares.select(
        F.col("flr_id").alias("event_id"), F.lit("FLR").alias("event_type"),
        F.col("peak_time").alias("event_time"), describe_flare("class_type").alias("description"),
        F.col("flare_magnitude").alias("severity_score"))
    cmes = stg_cmes.select(
        F.col("cme_id").alias("event_id"), F.lit("CME").alias("event_type"),
        F.col("start_time").alias("event_time"), describe_cme("source_location").alias("description"),
        F.lit(None).cast("double").alias("severity_score"))
    storms = stg_storms.select(
        F.col("gst_id").alias("event_id"), F.lit("GST").alias("event_type"),
        F.col("start_time").alias("event_time"), describe_storm().alias("description"),
        F.lit(None).cast("double").alias("severity_score"))
    return flares.unionByName(cmes).unionByName(storms)


def timeline_order() -> list[Column]:
    """Newest first, NULL times last, ties by event_id."""
    return [F.col("event_time").desc_nulls_last(), F.col("event_id").asc()]


def fresh_timeline(flare_pulls: DataFrame, cme_pulls: DataFrame, storm_pulls: DataFrame) -> DataFrame:
    """The timeline over the merged records of the landed pulls (only the columns it needs)."""
    flares = R.merged_flares(flare_pulls, ["peakTime", "classType"])
    return event_timeline_from(
        flares.select(F.col("flrID").alias("flr_id"), parse_feed_time("peakTime").alias("peak_time"),
                      F.col("classType").alias("class_type"),
                      flare_magnitude("classType").alias("flare_magnitude")),
        R.merged_cmes(cme_pulls, ["startTime", "sourceLocation"]).select(F.col("activityID").alias("cme_id"),
                                        parse_feed_time("startTime").alias("start_time"),
                                        F.col("sourceLocation").alias("source_location")),
        R.merged_storms(storm_pulls, ["startTime"]).select(F.col("gstID").alias("gst_id"),
                                            parse_feed_time("startTime").alias("start_time")),
    )


# -- registered jobs ---------------------------------------------------------------
def aurora_outlook(spark: SparkSession, base: str, now=None, warehouse: str | None = None) -> DataFrame:
    """The aurora outlook from the newest stored Kp reading, written as the outlook mart.

    ``now`` stamps ``calculated_at``; by default the newest storm pull's time,
    so a rebuild over the same landings gives the same row.
    """
    pulls = landing.read_storm_pulls(spark, base)
    stamp = instant(now) if now is not None else latest_pulled_at(pulls)
    outlook = aurora_outlook_from(S.stage_kp_from(R.merged_kp(pulls)), stamp)
    store = TableStore(spark, warehouse or run_dir(spark, "aurora_outlook"))
    return store.overwrite("aurora_forecast", outlook)


def event_timeline(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Merged flares, CMEs and storms in one newest-first timeline, written as the timeline mart.

    ``rank`` numbers rows from 1 by event_time descending (NULL last), ties by event_id.
    """
    timeline = fresh_timeline(landing.read_flare_pulls(spark, base), landing.read_cme_pulls(spark, base),
                              landing.read_storm_pulls(spark, base))
    ranked = global_rank(timeline, timeline_order())
    store = TableStore(spark, warehouse or run_dir(spark, "event_timeline"))
    return store.overwrite("space_weather_timeline", ranked)


def trailing_window_events(spark: SparkSession, base: str, as_of=None, days: int = 7) -> DataFrame:
    """Merged events dated from ``days`` before ``as_of`` through ``as_of`` (UTC dates, inclusive).

    Flares count by begin time, CMEs and storms by start time. ``as_of``
    defaults to the UTC date of the newest landed pull.
    """
    flr = landing.read_flare_pulls(spark, base)
    cme = landing.read_cme_pulls(spark, base)
    gst = landing.read_storm_pulls(spark, base)
    day = F.lit(str(as_of)).cast("date") if as_of is not None else F.to_date(latest_pulled_at(flr, cme, gst))
    events = (
        R.merged_flares(flr, ["beginTime"]).select(F.col("flrID").alias("event_id"), F.lit("FLR").alias("event_type"),
                                    parse_feed_time("beginTime").alias("window_time"))
        .unionByName(R.merged_cmes(cme, ["startTime"]).select(F.col("activityID").alias("event_id"), F.lit("CME").alias("event_type"),
                                               parse_feed_time("startTime").alias("window_time")))
        .unionByName(R.merged_storms(gst, ["startTime"]).select(F.col("gstID").alias("event_id"), F.lit("GST").alias("event_type"),
                                                 parse_feed_time("startTime").alias("window_time")))
    )
    d = F.to_date("window_time")
    return events.where((d >= F.date_sub(day, days)) & (d <= day))


# The time columns each staging relation parses.
STAGING_TIME_COLUMNS = {
    "stg_flares": schemas.STAGE_FLR_TIMES,
    "stg_cmes": schemas.STAGE_CME_TIMES,
    "stg_cme_analyses": schemas.STAGE_CME_ANALYSES_TIMES,
    "stg_cme_runs": schemas.STAGE_CME_RUNS_TIMES,
    "stg_cme_impacts": schemas.STAGE_CME_IMPACTS_TIMES,
    "stg_storms": schemas.STAGE_GST_TIMES,
    "stg_kp": schemas.STAGE_KP_TIMES,
}


def transform_models(spark: SparkSession, base: str, warehouse: str | None = None, now=None) -> DataFrame:
    """Load all landed pulls, expose the seven staging views, rebuild both marts.

    Returns the row count of every built relation. Each staging count is
    taken together with a check of every time text its relation parses. The
    counts come before the marts, so a time that does not parse fails the
    build and leaves the earlier marts in place.
    """
    ensure_checkpoint_dir(spark)
    store = TableStore(spark, warehouse or run_dir(spark, "transform_models"))
    flr = landing.read_flare_pulls(spark, base)
    cme = landing.read_cme_pulls(spark, base)
    gst = landing.read_storm_pulls(spark, base)
    written = R.merge_into_store(store, R.feed_batches(flr, cme, gst))
    views = S.staging_views({k: R.public(v) for k, v in written.items()})
    stamp = instant(now) if now is not None else latest_pulled_at(flr, cme, gst)
    builds = {
        "aurora_forecast": aurora_outlook_from(views["stg_kp"], stamp),
        "space_weather_timeline": event_timeline_from(views["stg_flares"], views["stg_cmes"], views["stg_storms"]),
    }
    raw_tables = {k: R.public(v) for k, v in written.items()}
    counts = []
    for view, (table, _) in S.STAGING_VIEWS.items():
        times = STAGING_TIME_COLUMNS[view]
        bad = sum((F.count_if(~feed_time_valid(c)) for c in times), F.lit(0))
        checked = F.when(bad > 0, F.raise_error(F.lit(f"invalid feed time in {table}"))) \
            .otherwise(F.count(F.lit(1)))
        counts.append(raw_tables[table].agg(checked.cast("bigint").alias("row_count"))
                      .select(F.lit(view).alias("relation"), "row_count"))
    staged = reduce(DataFrame.unionByName, counts).checkpoint()
    # The two marts are independent; their jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(builds)) as pool:
        futures = {name: pool.submit(store.overwrite, name, df) for name, df in builds.items()}
        marts = {name: future.result() for name, future in futures.items()}
    built = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("relation"), "row_count")
             for name, df in marts.items()]
    return reduce(DataFrame.unionByName, built, staged)
