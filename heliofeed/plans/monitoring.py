"""Feed monitoring: pull health, record history, latency and withdrawn events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeed import schemas
from heliofeed.functions import month_text, parse_feed_time
from heliofeed.sources import landing

# Feed tag, key column and event-time column of each landed feed.
FEEDS = {
    "FLR": ("flrID", "beginTime", landing.read_flare_pulls, schemas.FLARE_FIELDS),
    "CME": ("activityID", "startTime", landing.read_cme_pulls, schemas.CME_PARENT_FIELDS + ["cmeAnalyses"]),
    "GST": ("gstID", "startTime", landing.read_storm_pulls, schemas.STORM_PARENT_FIELDS + ["allKpIndex"]),
}


def _latest() -> Column:
    return F.struct("pull_id", "payload_pos")


def _micros(c: Column) -> Column:
    return F.unix_micros(c.cast("timestamp"))


def pull_health(spark: SparkSession, base: str) -> DataFrame:
    """Per feed: attempts, ok and failed pulls, days with a retry, and days without an ok pull.

    Days without an ok pull are counted over every date from the first to the
    last run date of the whole log.
    """
    log = landing.read_pull_log(spark, base)
    failed = F.col("status").isin("error", "timeout")
    per_day = log.groupBy("feed", "as_of").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count_if(failed).alias("n_failed"),
    )
    span = log.agg((F.datediff(F.max("as_of"), F.min("as_of")) + 1).alias("days")).scalar()
    return per_day.groupBy("feed").agg(
        F.sum("n").cast("bigint").alias("attempts"),
        F.sum("n_ok").cast("bigint").alias("ok_pulls"),
        F.sum("n_failed").cast("bigint").alias("failed_pulls"),
        F.count_if((F.col("n_ok") > 0) & (F.col("n_failed") > 0)).alias("retried_days"),
        F.count_if(F.col("n_ok") > 0).alias("_ok_days"),
        F.min("as_of").alias("first_as_of"),
        F.max("as_of").alias("last_as_of"),
    ).select("feed", "attempts", "ok_pulls", "failed_pulls", "retried_days",
             (span - F.col("_ok_days")).cast("bigint").alias("days_without_ok"), "first_as_of", "last_as_of")


def record_revisions(spark: SparkSession, base: str) -> DataFrame:
    """How each event was sent over time: pulls, versions, first/last receipt, and whether it changed.

    ``changed`` compares whole records (nested lists included, NULL equal to
    NULL) by a 256-bit digest of their JSON text. Each landed table is read
    once, and only ids, times and digests are shuffled.
    """
    out = None
    for tag, (key, _, reader, fields) in FEEDS.items():
        record = F.to_json(F.struct(*[c for c in fields if c != key]), {"ignoreNullFields": "false"})
        rows = reader(spark, base).select(F.col(key).alias("event_id"), "pull_id", "pulled_at", "versionId",
                                          F.sha2(record, 256).alias("digest"))
        agg = rows.groupBy("event_id").agg(
            F.lit(tag).alias("event_type"), F.count_distinct("pull_id").alias("n_pulls"),
            F.count_distinct("versionId").alias("n_versions"), F.max("versionId").alias("max_version"),
            F.min("pulled_at").alias("first_seen"), F.max("pulled_at").alias("last_seen"),
            (F.min("digest") != F.max("digest")).alias("changed"))
        out = agg if out is None else out.unionByName(agg)
    return out


def _merged_times(spark: SparkSession, base: str) -> DataFrame:
    """Per event: type, merged event time text, first receipt and newest carrying pull."""
    out = None
    for tag, (key, time_col, reader, _) in FEEDS.items():
        rows = reader(spark, base)
        agg = rows.groupBy(F.col(key).alias("event_id")).agg(
            F.max_by(F.col(time_col), _latest()).alias("time_text"),
            F.max_by(F.col("submissionTime"), _latest()).alias("submission_text"),
            F.min("pulled_at").alias("first_pulled_at"),
            F.max("pull_id").alias("last_pull_id"),
        ).select("event_id", F.lit(tag).alias("event_type"), "time_text", "submission_text",
                 "first_pulled_at", "last_pull_id")
        out = agg if out is None else out.unionByName(agg)
    return out


def late_first_sightings(spark: SparkSession, base: str, max_delay_hours: float = 48) -> DataFrame:
    """Events first received more than ``max_delay_hours`` after they happened."""
    events = _merged_times(spark, base).withColumn("event_time", parse_feed_time("time_text", "event time"))
    delay_us = _micros(F.col("first_pulled_at")) - _micros(F.col("event_time"))
    return events.where(delay_us > F.lit(int(max_delay_hours * 3_600_000_000))).select(
        "event_id", "event_type", "event_time", "first_pulled_at",
        F.floor(delay_us / F.lit(3_600_000_000)).cast("bigint").alias("delay_hours"))


def submission_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per feed and event month: how many minutes after the event its record was submitted.

    ``median_minutes`` is the lower median (the ceil(n/2)-th smallest).
    """
    events = _merged_times(spark, base).select(
        "event_type", parse_feed_time("time_text", "event time").alias("t"),
        parse_feed_time("submission_text", "submissionTime").alias("s"))
    lat = events.where(F.col("t").isNotNull() & F.col("s").isNotNull()).select(
        F.col("event_type").alias("feed"), month_text("t").alias("month"),
        F.floor((_micros(F.col("s")) - _micros(F.col("t"))) / F.lit(60_000_000)).cast("bigint").alias("minutes"))
    return lat.groupBy("feed", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY minutes)").cast("bigint").alias("median_minutes"),
        F.max("minutes").alias("max_minutes"),
    )


def pull_window_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per feed and date: events dated that day, and how many successful pulls requested it.

    Daily pulls request overlapping windows, so each date is normally covered
    by several pulls; a revision of an event is caught only while its date is
    still inside a window, so events on thinly covered dates are the ones a
    missed pull can leave stale. Rows cover every date from the first to the
    last run date of the log, for every feed, plus any other date holding a
    merged event; ``n_pulls`` is 0 and ``last_pull_id`` NULL where no ok
    pull covered the date.
    """
    log = landing.read_pull_log(spark, base)
    first, last = log.agg(F.min("as_of")).scalar(), log.agg(F.max("as_of")).scalar()
    calendar = log.select("feed").distinct().select("feed", F.explode(F.sequence(first, last)).alias("day"))
    covered = log.where(F.col("status") == "ok").select(
        "feed", "pull_id", F.explode(F.sequence("start_date", "end_date")).alias("day")) \
        .groupBy("feed", "day").agg(F.count(F.lit(1)).alias("n_pulls"), F.max("pull_id").alias("last_pull_id"))
    events = _merged_times(spark, base).select(
        F.col("event_type").alias("feed"), F.to_date(parse_feed_time("time_text", "event time")).alias("day")) \
        .where(F.col("day").isNotNull()).groupBy("feed", "day").agg(F.count(F.lit(1)).alias("n_events"))
    days = calendar.unionByName(events.select("feed", "day")).distinct()
    return days.join(events, ["feed", "day"], "left").join(covered, ["feed", "day"], "left").select(
        "feed", "day", F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
        F.coalesce("n_pulls", F.lit(0)).cast("bigint").alias("n_pulls"), "last_pull_id")


def withdrawn_events(spark: SparkSession, base: str) -> DataFrame:
    """Events missing from the newest ok pull that covered their date; they stay stored.

    The covering pulls come from the pull log: each ok pull covers every date
    of its request window. The log holds a few rows per feed and day, so the
    date table derived from it is small next to the landed records.
    """
    log = landing.read_pull_log(spark, base).where(F.col("status") == "ok")
    covering = log.select("feed", "pull_id", F.explode(F.sequence("start_date", "end_date")).alias("day")) \
        .groupBy("feed", "day").agg(F.max("pull_id").alias("latest_pull_id"))
    events = _merged_times(spark, base).select(
        "event_id", "event_type", F.to_date(parse_feed_time("time_text", "event time")).alias("day"), "last_pull_id")
    with_latest = events.join(covering, (events.event_type == covering.feed) & (events.day == covering.day)) \
        .select("event_id", "event_type", "latest_pull_id", "last_pull_id")
    carried = None
    for tag, (key, _, reader, _) in FEEDS.items():
        pairs = reader(spark, base).select(F.lit(tag).alias("event_type"), F.col(key).alias("event_id"),
                                           F.col("pull_id").alias("latest_pull_id"))
        carried = pairs if carried is None else carried.unionByName(pairs)
    return with_latest.join(carried, ["event_type", "event_id", "latest_pull_id"], "left_anti") \
        .select("event_id", "event_type", "latest_pull_id", "last_pull_id")


def approx_daily_distinct_events(spark: SparkSession, base: str) -> DataFrame:
    """Per feed and UTC pull date, the number of distinct event keys delivered.

    The counts are exact: repeats of a key are removed before and after the
    shuffle, and then the keys are counted, so no group is gathered.
    """
    keys = None
    for tag, (key, _, reader, _) in FEEDS.items():
        rows = reader(spark, base).select(F.lit(tag).alias("feed"), F.to_date("pulled_at").alias("day"),
                                          F.col(key).alias("event_key"))
        keys = rows if keys is None else keys.unionByName(rows)
    return keys.distinct().groupBy("feed", "day").agg(F.count("event_key").cast("double").alias("approx_events"))
