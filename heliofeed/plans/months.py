"""The event archive published by month.

Each month of the archive is a folder of JSON Lines, newest event first, so a
calendar loads only the month that it shows. A later publication compares its
events with the published ones and rewrites the months that changed; an event
that moves to another month changes both.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeed import schemas
from heliofeed.plans import exports as E
from heliofeed.session import ensure_checkpoint_dir, run_dir
from heliofeed.sinks import KeyedTable
from heliofeed.sources import archive as A

log = logging.getLogger(__name__)


def event_month() -> Column:
    return F.substring("event_time", 1, 7)


def archive_months(spark: SparkSession, path: str) -> KeyedTable:
    """The archive by month in the folder ``path``; events without a time are a month of their own."""
    return KeyedTable(spark, path, schemas.ARCHIVE, ["event_id"], F.nullif(event_month(), F.lit("")), partition="month",
                      moves=True, sort=E.archive_order(), file_format="json")


def publish_archive_months(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publish the merged archive by month and report what changed in each month.

    With ``out`` naming an earlier publication, only months that differ from it
    are rewritten, and events that it alone holds stay. The landed archive is
    only read. Columns: month, n_events, n_added, n_removed, n_revised.
    """
    ensure_checkpoint_dir(spark)
    landed = A.read_archive_lines(spark, base)
    landed.warn_skipped()
    new = E.merge_archive(landed.rows, E.fresh_archive_rows(spark, base)).checkpoint()
    table = archive_months(spark, out or f"{run_dir(spark, 'publish_archive_months')}/timeline")
    log.info("archive: months rewritten in %s: %s", table.path, ", ".join(table.merge(new)) or "none")

    record = F.struct(*schemas.ARCHIVE_FIELDS[1:])
    old = E.current_archive_rows(landed.rows).select("event_id", event_month().alias("old_month"), record.alias("old"), F.lit(True).alias("known"))
    both = new.select("event_id", event_month().alias("month"), record.alias("new")).join(old, "event_id", "left").withColumns({
        "known": F.coalesce("known", F.lit(False)), "same_month": F.col("month").eqNullSafe(F.col("old_month"))})
    here = both.select("month", F.lit(1).alias("n_events"), (~F.col("known") | ~F.col("same_month")).cast("int").alias("n_added"), F.lit(0).alias("n_removed"),
                       (F.col("known") & F.col("same_month") & ~F.col("new").eqNullSafe(F.col("old"))).cast("int").alias("n_revised"))
    left = both.where("known AND NOT same_month").select("old_month", F.lit(0), F.lit(0), F.lit(1), F.lit(0))
    return here.union(left).groupBy("month").agg(*[F.sum(c).alias(c) for c in here.columns[1:]])
