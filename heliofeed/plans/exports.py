"""Publishing: the outlook snapshot, the event archive and the calendar views.

The archive is the durable history: the fresh timeline is merged into the
previously published archive by ``event_id`` (fresh rows win, archive-only
events survive) and published newest first as JSON Lines with nulls written
out. The old archive is read tolerantly and is never overwritten; each
publication goes to a new folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from heliofeed import schemas
from heliofeed.functions import EVENT_TYPES, event_time_text, iso_offset_text
from heliofeed.operators.merge import latest_per_key
from heliofeed.operators.ranking import global_rank
from heliofeed.plans import raw as R
from heliofeed.plans import staging as S
from heliofeed.plans.marts import aurora_outlook_from, fresh_timeline, instant, latest_pulled_at
from heliofeed.session import ensure_checkpoint_dir, run_dir
from heliofeed.sources import archive as A
from heliofeed.sources import landing

log = logging.getLogger(__name__)

def archive_order() -> list[Column]:
    """Newest event_time text first, missing times last, ties by event_id."""
    return [F.col("event_time").desc_nulls_last(), F.col("event_id").asc()]


def valid_archive_rows(rows: DataFrame) -> DataFrame:
    """Archive rows with a usable id: NULL and empty ids are dropped (spaces are kept)."""
    return rows.where(F.col("event_id") != "")


def current_archive_rows(rows: DataFrame) -> DataFrame:
    """One row per valid event_id: the one from the greatest line_no."""
    return latest_per_key(valid_archive_rows(rows), ["event_id"], ["line_no"]).select(
        "event_id", "line_no", *schemas.ARCHIVE_FIELDS[1:])


def timeline_as_text(timeline: DataFrame) -> DataFrame:
    """Timeline rows in archive form: event_time as ISO text with seconds."""
    return timeline.select("event_id", "event_type", event_time_text("event_time").alias("event_time"),
                           "description", "severity_score")


def merge_archive(old_rows: DataFrame, fresh: DataFrame, keep_source: bool = False) -> DataFrame:
    """Fresh rows replace archive rows with their id; archive-only ids survive.

    One aggregation does both the archive's own de-duplication (last line
    wins) and the merge (fresh beats any line). With ``keep_source`` a
    ``_src`` column tells fresh rows (1) from archive rows (0).
    """
    old = valid_archive_rows(old_rows).select(*schemas.ARCHIVE_FIELDS, F.lit(0).alias("_src"),
                                              F.col("line_no").alias("_line"))
    new = fresh.select(*schemas.ARCHIVE_FIELDS, F.lit(1).alias("_src"), F.lit(0).cast("bigint").alias("_line"))
    merged = latest_per_key(old.unionByName(new), ["event_id"], ["_src", "_line"])
    return merged.select(*schemas.ARCHIVE_FIELDS, *(["_src"] if keep_source else []))


def _landed(spark: SparkSession, base: str):
    return (landing.read_flare_pulls(spark, base), landing.read_cme_pulls(spark, base),
            landing.read_storm_pulls(spark, base))


def fresh_archive_rows(spark: SparkSession, base: str) -> DataFrame:
    return timeline_as_text(fresh_timeline(*_landed(spark, base)))


def published_archive(spark: SparkSession, base: str) -> DataFrame:
    """The archive as an export over ``base`` publishes it (unranked, not written)."""
    old = A.read_archive_lines(spark, base)
    return merge_archive(old.rows, fresh_archive_rows(spark, base))


def write_archive(ranked: DataFrame, path: str) -> dict:
    """JSON Lines in rank order, nulls written out; part files follow the order.

    Returns the published total (and, when ``ranked`` carries ``_src``, how
    many rows came from this run), observed while writing, not by another pass.
    """
    counts = Observation("archive_counts")
    metrics = [F.count(F.lit(1)).alias("archive_total")]
    if "_src" in ranked.columns:
        metrics.append(F.count_if(F.col("_src") == 1).alias("fresh_rows"))
    # Observed after the sort: a range sort reads its own input twice, once to choose the ranges.
    (ranked.orderBy("rank").observe(counts, *metrics).select(*schemas.ARCHIVE_FIELDS)
     .write.mode("overwrite").option("ignoreNullFields", "false").json(path))
    return counts.get


def outlook_snapshot_row(outlook: DataFrame) -> DataFrame:
    """The outlook as export text: times as ISO text, build time with offset."""
    return outlook.select(
        "gst_id",
        F.date_format("last_observed_time", "yyyy-MM-dd'T'HH:mm:ss").alias("last_observed_time"),
        "last_kp_index", "source", "aurora_chance",
        iso_offset_text("calculated_at").alias("calculated_at"),
    )


SNAPSHOT = "gst_id string, last_observed_time string, last_kp_index double, source string, " \
           "aurora_chance string, calculated_at string"


def write_snapshot(spark: SparkSession, snapshot: DataFrame, path: str) -> DataFrame:
    """Write the first snapshot row as one JSON object, or the text ``null``; replaces the file."""
    as_json = F.to_json(F.struct(*snapshot.columns), {"ignoreNullFields": "false"})
    text = spark.range(1).select(F.coalesce(snapshot.select(as_json).limit(1).scalar(), F.lit("null")).alias("value"))
    text.coalesce(1).write.mode("overwrite").text(path)
    written = spark.read.text(path)
    return written.where(F.col("value") != "null").select(
        F.from_json("value", SNAPSHOT).alias("s")).select("s.*")


# -- registered jobs ------------------------------------------------------------------
def export_outlook_snapshot(spark: SparkSession, base: str, now=None, out: str | None = None) -> DataFrame:
    """Publish the aurora outlook as one JSON object (or ``null``) and return what was written."""
    pulls = landing.read_storm_pulls(spark, base)
    stamp = instant(now) if now is not None else latest_pulled_at(pulls)
    outlook = aurora_outlook_from(S.stage_kp_from(R.merged_kp(pulls)), stamp)
    target = out or run_dir(spark, "export_outlook_snapshot")
    return write_snapshot(spark, outlook_snapshot_row(outlook), f"{target}/aurora_forecast")


def export_timeline_archive(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge the fresh timeline into the old archive and publish it newest first.

    Writes JSON Lines to a new folder (the old archive is only read), logs
    the archive total and the fresh-row count, and returns the published
    rows with their 1-based ``rank``.
    """
    old = A.read_archive_lines(spark, base)
    old.warn_skipped()
    fresh = fresh_archive_rows(spark, base)
    ranked = global_rank(merge_archive(old.rows, fresh, keep_source=True), archive_order())
    target = out or run_dir(spark, "export_timeline_archive")
    counts = write_archive(ranked, f"{target}/timeline")
    log.info("archive: %d events published to %s/timeline, %d from this run",
             counts["archive_total"], target, counts["fresh_rows"])
    return ranked.drop("_src")


def archive_scan(spark: SparkSession, base: str) -> DataFrame:
    """The old archive read tolerantly into typed rows; non-object lines are skipped and counted."""
    read = A.read_archive_lines(spark, base)
    read.warn_skipped()
    return read.rows


def archive_current_rows(spark: SparkSession, base: str) -> DataFrame:
    """The old archive reduced to one valid row per event id (last line wins)."""
    return current_archive_rows(A.read_archive_lines(spark, base).rows)


def archive_export_counts(spark: SparkSession, base: str) -> DataFrame:
    """What an export publishes: archive size, rows from this run, and whether a snapshot exists."""
    flr, cme, gst = _landed(spark, base)
    fresh = timeline_as_text(fresh_timeline(flr, cme, gst))
    archive = merge_archive(A.read_archive_lines(spark, base).rows, fresh)
    has_reading = R.kp_occurrences(gst).limit(1).agg(F.count(F.lit(1)) > 0)
    return spark.range(1).select(
        archive.agg(F.count(F.lit(1))).scalar().alias("archive_total"),
        fresh.agg(F.count(F.lit(1))).scalar().alias("fresh_rows"),
        has_reading.scalar().alias("has_snapshot"),
    )


def archive_revision_report(spark: SparkSession, base: str) -> DataFrame:
    """Classify every event id as new, revised, unchanged or archive_only before publishing."""
    old = valid_archive_rows(A.read_archive_lines(spark, base).rows)
    fresh = fresh_archive_rows(spark, base)
    fields = schemas.ARCHIVE_FIELDS[1:]
    both = old.select("event_id", F.struct(*fields).alias("rec"), F.lit(0).alias("_src"), "line_no").unionByName(
        fresh.select("event_id", F.struct(*fields).alias("rec"), F.lit(1).alias("_src"),
                     F.lit(0).cast("bigint").alias("line_no")))
    per_id = both.groupBy("event_id").agg(
        F.max_by(F.when(F.col("_src") == 0, F.col("rec")), F.when(F.col("_src") == 0, F.col("line_no"))).alias("o"),
        F.max(F.col("_src") == 0).alias("in_old"),
        F.max_by(F.when(F.col("_src") == 1, F.col("rec")), F.col("_src")).alias("f"),
        F.max(F.col("_src") == 1).alias("in_fresh"),
    )
    status = (F.when(~F.col("in_old"), "new")
              .when(~F.col("in_fresh"), "archive_only")
              .when(F.col("o").eqNullSafe(F.col("f")), "unchanged")
              .otherwise("revised"))
    return per_id.select("event_id", status.alias("status"))


def _event_day(c: str = "event_time") -> Column:
    return F.substring(F.col(c), 1, 10).try_cast("date")


def calendar_counts(spark: SparkSession, base: str, month: str | None = None,
                    types=EVENT_TYPES) -> DataFrame:
    """Published events per day of ``month`` (``yyyy-MM``), in total and per chosen type.

    ``month`` defaults to the month of the latest event day in the archive.
    The archive is read once into per-day counts (one row per event day),
    which are checkpointed; the month is then chosen from that small table.
    """
    ensure_checkpoint_dir(spark)
    archive = published_archive(spark, base).select("event_type", _event_day().alias("day"))
    chosen = archive.where(F.col("event_type").isin(list(types)) & F.col("day").isNotNull())
    per_day = chosen.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("event_type") == "FLR").alias("n_flr"),
        F.count_if(F.col("event_type") == "CME").alias("n_cme"),
        F.count_if(F.col("event_type") == "GST").alias("n_gst"),
    ).checkpoint()
    wanted = F.lit(month) if month is not None else F.date_format(per_day.agg(F.max("day")).scalar(), "yyyy-MM")
    return per_day.where(F.date_format("day", "yyyy-MM") == wanted)


def day_detail(spark: SparkSession, base: str, day: str | None = None, types=EVENT_TYPES) -> DataFrame:
    """The published events of one day and chosen types, newest first, with ``rank``.

    ``day`` defaults to the latest event day in the archive. The merged archive
    is built once and checkpointed, as the default needs it before the filter.
    """
    ensure_checkpoint_dir(spark)
    archive = published_archive(spark, base).withColumn("_day", _event_day())
    if day is None:
        archive = archive.checkpoint()
    wanted = F.lit(day).cast("date") if day is not None else archive.agg(F.max("_day")).scalar()
    chosen = archive.where((F.col("_day") == wanted) & F.col("event_type").isin(list(types))).drop("_day")
    return global_rank(chosen, archive_order())


def archive_summary(spark: SparkSession, base: str) -> DataFrame:
    """Archive size, first event day (the launch date) and latest event day."""
    archive = published_archive(spark, base)
    day = F.when(F.col("event_time").isNotNull(), _event_day())
    return archive.agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min(day).alias("first_day"),
        F.max(day).alias("latest_day"),
    )
