"""The live feed: current conditions, de-duplicated readings, alert episodes.

Live readings arrive late, are re-reported under new ids (sometimes with a
new value) and are sometimes delivered twice. A reading's current value is
the report with the greatest ``received_at``, ties to the greatest
``reading_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliofeed.functions import aurora_level, parse_feed_time
from heliofeed.operators.merge import latest_per_key
from heliofeed.plans import raw as R
from heliofeed.plans import staging as S
from heliofeed.plans.marts import instant, newest_reading
from heliofeed.sources import landing

REPORT_KEY = ["metric", "observed_time", "source"]
REPORT_ORDER = ["received_at", "reading_id"]


def current_reports(readings: DataFrame) -> DataFrame:
    """One row per (metric, observed_time, source): its most recently received report."""
    return latest_per_key(readings, REPORT_KEY, REPORT_ORDER, ["reading_id", "value", "received_at"])


def _now_or_latest(now, readings: DataFrame) -> Column:
    return instant(now) if now is not None else readings.agg(F.max("received_at")).scalar()


def minutes_between(earlier_ntz: Column, later: Column) -> Column:
    """Whole minutes from a UTC wall-clock time to an instant, rounded down."""
    micros = F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier_ntz.cast("timestamp"))
    return F.floor(micros / F.lit(60_000_000)).cast("bigint")


# -- registered jobs -----------------------------------------------------------------
def live_reading_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One current value per metric, observation time and source, with its report count.

    Copies share their reading_id, so reducing to one row per reading first
    makes the report count a plain count in the second aggregation.
    """
    readings = landing.read_live_readings(spark, base)
    per_reading = latest_per_key(readings, [*REPORT_KEY, "reading_id"], REPORT_ORDER, ["value", "received_at"])
    return per_reading.groupBy(*REPORT_KEY).agg(
        F.max_by(F.struct("reading_id", "value", "received_at"), F.struct(*REPORT_ORDER)).alias("w"),
        F.count(F.lit(1)).alias("n_reports"),
    ).select(*REPORT_KEY, "w.reading_id", "w.value", "w.received_at", "n_reports")


def live_conditions(spark: SparkSession, base: str, now=None) -> DataFrame:
    """Each live metric's current value as known at ``now`` (default: the newest arrival).

    Per metric, among readings received at or before ``now``: the greatest
    observed_time, ties to the greatest received_at, then reading_id.
    """
    readings = landing.read_live_readings(spark, base)
    known = readings.where(F.col("received_at") <= _now_or_latest(now, readings))
    return latest_per_key(known, ["metric"], ["observed_time", "received_at", "reading_id"],
                          ["reading_id", "observed_time", "value", "source", "received_at"])


def outlook_with_fallback(spark: SparkSession, base: str, now=None, max_age_minutes: int = 180) -> DataFrame:
    """The aurora outlook from live Kp, else from the newest stored storm reading.

    ``now`` defaults to the newest live arrival or storm pull. ``is_stale``
    flags an outlook older than ``max_age_minutes``.
    """
    readings = landing.read_live_readings(spark, base)
    storms = landing.read_storm_pulls(spark, base)
    if now is not None:
        stamp = instant(now)
    else:
        stamp = readings.select(F.col("received_at").alias("t")).unionByName(
            storms.select(F.col("pulled_at").alias("t"))).agg(F.max("t")).scalar()
    live = readings.where((F.col("metric") == "kp") & F.col("value").isNotNull() & (F.col("received_at") <= stamp))
    live_top = live.orderBy(F.col("observed_time").desc(), F.col("received_at").desc(),
                            F.col("reading_id").desc()).limit(1).select(
        F.lit("live").alias("origin"), "observed_time", F.col("value").alias("kp"), F.lit(0).alias("_prio"))
    stored_top = newest_reading(S.stage_kp_from(R.merged_kp(storms))).select(
        F.lit("snapshot").alias("origin"), "observed_time", F.col("kp_index").alias("kp"), F.lit(1).alias("_prio"))
    chosen = live_top.unionByName(stored_top).orderBy("_prio").limit(1)
    age = minutes_between(F.col("observed_time"), stamp)
    return chosen.select("origin", "observed_time", "kp", aurora_level("kp").alias("aurora_chance"),
                         age.alias("age_minutes"), (age > F.lit(max_age_minutes)).alias("is_stale"))


def aurora_episodes(spark: SparkSession, base: str, threshold: float = 5.0, max_gap_minutes: int = 180) -> DataFrame:
    """Episodes of live Kp at or above ``threshold``; readings at most ``max_gap_minutes`` apart join.

    Readings are first folded into fixed buckets ``max_gap_minutes`` wide
    (one partial aggregation over all readings): two readings in one bucket
    are never more than the gap apart, so an episode can only end between
    buckets. The bucket summaries, at most one per bucket of the covered time
    span, are then chained in time order.
    """
    readings = landing.read_live_readings(spark, base).where(F.col("metric") == "kp")
    current = latest_per_key(readings, ["observed_time", "source"], REPORT_ORDER, ["value"])
    kept = current.where(F.col("value") >= threshold)
    gap_us = max_gap_minutes * 60_000_000
    t_us = F.unix_micros(F.col("observed_time").cast("timestamp"))
    buckets = kept.groupBy(F.floor(t_us / F.lit(gap_us)).alias("bucket")).agg(
        F.min("observed_time").alias("first_t"), F.max("observed_time").alias("last_t"),
        F.count(F.lit(1)).alias("n"), F.max("value").alias("kp_max"))
    in_time = Window.orderBy("bucket")
    gap = F.unix_micros(F.col("first_t").cast("timestamp")) - F.unix_micros(
        F.lag("last_t").over(in_time).cast("timestamp"))
    starts = buckets.withColumn("_new", F.when(gap.isNull() | (gap > F.lit(gap_us)), 1).otherwise(0))
    episodes = starts.withColumn("_episode", F.sum("_new").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    return episodes.groupBy("_episode").agg(
        F.min("first_t").alias("episode_start"), F.max("last_t").alias("episode_end"),
        F.sum("n").cast("bigint").alias("n_readings"), F.max("kp_max").alias("kp_max"),
    ).select("episode_start", "episode_end", "n_readings", "kp_max",
             F.when(F.col("kp_max") >= 7, "high").otherwise("moderate").alias("level"))


def kp_daily_max(spark: SparkSession, base: str) -> DataFrame:
    """Each UTC day's highest Kp from stored storm readings and from the live feed."""
    kp = R.merged_kp(landing.read_storm_pulls(spark, base), ["observedTime", "kpIndex"])
    storm = kp.where(F.col("kpIndex").isNotNull()).select(
        F.to_date(parse_feed_time("observedTime")).alias("day"),
        F.col("kpIndex").alias("storm_kp"), F.lit(None).cast("double").alias("live_kp"))
    readings = landing.read_live_readings(spark, base).where(F.col("metric") == "kp")
    live = latest_per_key(readings, ["observed_time", "source"], REPORT_ORDER, ["value"]).where(
        F.col("value").isNotNull()).select(
        F.to_date("observed_time").alias("day"), F.lit(None).cast("double").alias("storm_kp"),
        F.col("value").alias("live_kp"))
    return storm.unionByName(live).where(F.col("day").isNotNull()).groupBy("day").agg(
        F.max("storm_kp").alias("storm_kp_max"), F.max("live_kp").alias("live_kp_max"))
