"""All published versions of the event archive: what changed, and what was lost.

A version consists of the files with its number, each one JSON array of
events. A file that is no JSON array counts as empty, elements that are no
objects are skipped, and of a repeated event id the last record counts.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliofeed import schemas
from heliofeed.functions.json_arrays import json_array
from heliofeed.operators.merge import latest_per_key
from heliofeed.operators.ranking import global_rank
from heliofeed.plans.exports import archive_order, valid_archive_rows, write_archive
from heliofeed.session import run_dir, use_utc
from heliofeed.sources.archive import event_fields, is_object
from heliofeed.sources.landing import table_path

log = logging.getLogger(__name__)


@dataclass
class Versions:
    """The files of all versions, and the events of each version: version_no and the archive fields."""

    files: DataFrame
    rows: DataFrame


def read_versions(spark: SparkSession, base: str) -> Versions:
    """Parse every published file once; warn of files that hold no JSON array."""
    use_utc(spark)
    files = spark.read.parquet(table_path(base, "archive_files"))
    seen = Observation("archive_files")
    parsed = files.select("version_no", "file_id", json_array("content", T.VariantType()).alias("items")).observe(
        seen, F.count_if(F.col("items").isNull()).alias("invalid"))
    records = parsed.select("version_no", "file_id", F.posexplode("items").alias("place", "item")).where(
        is_object(F.col("item"))).select("version_no", "file_id", "place", *event_fields("item"))
    rows = latest_per_key(valid_archive_rows(records), ["version_no", "event_id"], ["file_id", "place"]).select(
        "version_no", *schemas.ARCHIVE_FIELDS)
    path = run_dir(spark, "archive_versions")
    rows.write.parquet(path)
    if seen.get["invalid"]:
        log.warning("archive: %d published files hold no JSON array and count as empty", seen.get["invalid"])
    return Versions(files, spark.read.schema(rows.schema).parquet(path))


def archive_publication_diff(spark: SparkSession, base: str) -> DataFrame:
    """The event ids that each version added, revised or dropped against the version before it.

    Each record is sent to its own version and to the next one, where the two
    meet in one aggregation. All events of the first version are added.
    """
    versions = read_versions(spark, base)
    # One row per publication, whatever the number of events.
    numbers = versions.files.select("version_no").distinct().select(
        "version_no", F.lead("version_no").over(Window.orderBy("version_no")).alias("next_no"))
    record = F.struct(*schemas.ARCHIVE_FIELDS[1:])
    rows = versions.rows.select("version_no", "event_id", record.alias("record")).join(numbers, "version_no")
    sides = rows.select("version_no", "event_id", F.col("record").alias("now"), F.lit(None).alias("before")).union(
        rows.where("next_no IS NOT NULL").select("next_no", "event_id", F.lit(None), "record"))
    pairs = sides.groupBy("version_no", "event_id").agg(
        F.any_value("now", True).alias("now"), F.any_value("before", True).alias("before"))
    change = (F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "dropped")
              .when(~F.col("now").eqNullSafe(F.col("before")), "revised"))
    return pairs.select("version_no", "event_id", change.alias("change")).where("change IS NOT NULL")


def archive_recovery(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The full archive from all versions: every event as the newest version that holds it has it.

    Written newest first as JSON Lines to a new folder, which later exports can
    continue. ``restored`` marks the events that the newest version lacks.
    """
    versions = read_versions(spark, base)
    newest = versions.files.agg(F.max("version_no")).scalar()
    events = latest_per_key(versions.rows, ["event_id"], ["version_no"]).select(
        *schemas.ARCHIVE_FIELDS, F.col("version_no").alias("last_version_no"),
        (F.col("version_no") < newest).alias("restored"))
    ranked = global_rank(events, archive_order())
    target = out or run_dir(spark, "archive_recovery")
    total = write_archive(ranked, f"{target}/timeline")["archive_total"]
    log.info("archive: %d events written to %s/timeline, %d of them restored",
             total, target, ranked.where("restored").count())
    return ranked.drop("rank")
