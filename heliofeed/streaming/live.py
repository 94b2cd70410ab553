"""Live Kp as a stream: the current outlook, and 3-hour window summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from heliofeed import schemas
from heliofeed.functions import aurora_level
from heliofeed.operators.merge import latest_per_key
from heliofeed.session import ensure_checkpoint_dir, run_dir
from heliofeed.sinks import KeyedTable
from heliofeed.sources import landing


def _outlook(readings: DataFrame) -> DataFrame:
    """The newest Kp reading with a value: one row of state, combined partially in every task."""
    newest = readings.where((F.col("metric") == "kp") & F.col("value").isNotNull()).agg(
        F.max(F.struct("observed_time", "reading_id", "value")).alias("n"))
    return newest.where(F.col("n").isNotNull()).select(
        F.col("n.reading_id").alias("reading_id"), F.col("n.observed_time").alias("observed_time"),
        F.col("n.value").alias("kp"), aurora_level(F.col("n.value")).alias("aurora_chance"))


def start_live_outlook_stream(spark: SparkSession, base: str, out: str, checkpoint: str,
                              interval: str | None = "60 seconds",
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the live outlook stream; each trigger (every ``interval``) rewrites ``<out>/outlook``.

    With ``interval=None`` it processes all available input once and stops.
    """
    readings = landing.stream_landed(spark, base, "live_readings", schemas.LIVE_READINGS, max_files_per_trigger)
    target = f"{out}/outlook"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = (_outlook(readings).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def live_outlook_stream(spark: SparkSession, base: str, out: str | None = None,
                        checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the newest live Kp reading and its aurora level current as readings stream in.

    The state is one row: the greatest (observed_time, reading_id) among Kp
    readings with a value. Late readings are never dropped, and the answer
    does not depend on arrival order or batching. Runs over all available
    files and returns the outlook after the last one.
    """
    root = out or run_dir(spark, "live_outlook_stream")
    start_live_outlook_stream(spark, base, root, checkpoint or f"{root}/_checkpoint", None,
                              max_files_per_trigger).awaitTermination()
    return spark.read.schema(
        "reading_id bigint, observed_time timestamp_ntz, kp double, aurora_chance string").parquet(f"{root}/outlook")


WINDOW_HOURS = 3


def _counted_kp(readings: DataFrame, lateness_hours: float) -> DataFrame:
    """Kp readings with a value, tagged with their 3-hour UTC window; late arrivals removed."""
    t_us = F.unix_micros(F.col("observed_time").cast("timestamp"))
    width = WINDOW_HOURS * 3_600_000_000
    start_us = F.floor(t_us / F.lit(width)) * F.lit(width)
    start = F.timestamp_micros(start_us).cast("timestamp_ntz")
    end = F.timestamp_micros(start_us + F.lit(width)).cast("timestamp_ntz")
    tagged = readings.where((F.col("metric") == "kp") & F.col("value").isNotNull()).select(
        "*", start.alias("window_start"), end.alias("window_end"),
        (F.timestamp_micros(start_us + F.lit(width)) + F.expr(f"INTERVAL {int(lateness_hours * 60)} MINUTES"))
        .alias("deadline"))
    return tagged.where(F.col("received_at") <= F.col("deadline"))


def _summarise(reports: DataFrame) -> DataFrame:
    return reports.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n_readings"), F.max("value").alias("kp_max"), F.avg("value").alias("kp_mean"))


def start_live_kp_window_stream(spark: SparkSession, base: str, out: str, checkpoint: str,
                                interval: str | None = "60 seconds", lateness_hours: float = 6,
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the window stream; each trigger writes the windows it changed into ``<out>/changed``.

    A reading counts only if it arrived no later than its window's end plus
    ``lateness_hours``; re-reports of one (observed_time, source) keep the
    newest counted one. The kept reports are a table by month, of which a trigger
    rewrites the months that it changes, so the summaries do not depend on the
    order in which readings are read. With
    ``interval=None`` it processes all available input once and stops.
    """
    readings = landing.stream_landed(spark, base, "live_readings", schemas.LIVE_READINGS, max_files_per_trigger)
    reports = _reports(spark, out)

    def merge(batch: DataFrame, batch_id: int) -> None:
        counted = _counted_kp(batch, lateness_hours)
        fresh = latest_per_key(counted.select(*reports.columns), REPORT_KEY, REPORT_ORDER).checkpoint()
        reports.merge(fresh)
        months = reports.rows(reports.parts_of(fresh.withColumn(reports.partition, reports.value)))
        changed = months.join(fresh.select("window_start").distinct(), "window_start", "left_semi")
        _summarise(changed).write.mode("overwrite").parquet(f"{out}/changed/batch={batch_id}")

    writer = readings.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


REPORT_KEY = ["observed_time", "source"]
REPORT_ORDER = ["received_at", "reading_id"]


def _reports(spark: SparkSession, out: str) -> KeyedTable:
    """The kept reports, by month of observation."""
    ensure_checkpoint_dir(spark)
    schema = T.StructType.fromDDL("observed_time timestamp_ntz, source string, received_at timestamp, reading_id bigint, "
                                  "value double, window_start timestamp_ntz, window_end timestamp_ntz")
    return KeyedTable(spark, f"{out}/kp_reports", schema, REPORT_KEY, F.date_format("observed_time", "yyyy-MM"), REPORT_ORDER, partition="month")


def live_kp_window_stream(spark: SparkSession, base: str, out: str | None = None,
                          checkpoint: str | None = None, lateness_hours: float = 6,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Live Kp summarised per 3-hour UTC window, counting readings up to ``lateness_hours`` late.

    Runs the window stream over all available files and returns the summary of
    every window from the stored reports.
    """
    root = out or run_dir(spark, "live_kp_window_stream")
    start_live_kp_window_stream(spark, base, root, checkpoint or f"{root}/_checkpoint", None,
                                lateness_hours, max_files_per_trigger).awaitTermination()
    return _summarise(_reports(spark, root).rows())
