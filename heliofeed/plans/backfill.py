"""Backfill from recorded feed responses: raw tables, marts and publication."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliofeed import schemas
from heliofeed.functions import EVENT_TYPES
from heliofeed.functions.json_arrays import json_array
from heliofeed.operators.ranking import global_rank
from heliofeed.plans import exports as E
from heliofeed.plans import raw as R
from heliofeed.plans import staging as S
from heliofeed.plans.marts import aurora_outlook_from, event_timeline_from, latest_pulled_at
from heliofeed.plans.publications import read_versions
from heliofeed.session import ensure_checkpoint_dir, run_dir, use_utc
from heliofeed.sinks import TableStore
from heliofeed.sources import archive as A
from heliofeed.sources import landing
from heliofeed.sources.feed_json import RECORD_SCHEMAS
from heliofeed.sources.landing import table_path
from heliofeed.sources.responses import land_responses

log = logging.getLogger(__name__)


def _load(spark: SparkSession, base: str, store: TableStore) -> dict[str, DataFrame]:
    flares, cmes, storms = (land_responses(spark, base, feed) for feed in ("FLR", "CME", "GST"))
    return R.merge_into_store(store, R.feed_batches(flares, cmes, storms))


def load_feed_responses(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Load the recorded responses of all feeds; count the stored rows that each response supplied.

    A record, analysis or run without its key fails the load before anything is
    committed. Rows of other keys in ``warehouse`` stay, and loading a response
    again changes nothing. Response ids and pull ids of one warehouse form one
    order.
    """
    store = TableStore(spark, warehouse or run_dir(spark, "load_feed_responses"))
    tables = _load(spark, base, store)
    return reduce(DataFrame.unionByName, (
        table.groupBy(F.col("_pull_id").alias("response_id")).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "response_id", "row_count") for name, table in tables.items()))


def _rebuild_marts(store: TableStore, tables: dict[str, DataFrame], now: Column) -> tuple[DataFrame, DataFrame]:
    """Both marts, outlook and timeline, from the raw tables; returns the stored rows."""
    staged = {view: build(R.public(tables[table])) for view, (table, build) in S.STAGING_VIEWS.items()}
    return (store.overwrite("aurora_forecast", aurora_outlook_from(staged["stg_kp"], now)),
            store.overwrite("space_weather_timeline", event_timeline_from(staged["stg_flares"], staged["stg_cmes"], staged["stg_storms"])))


def _publish(spark: SparkSession, outlook: DataFrame, timeline: DataFrame, old: DataFrame, target: str) -> DataFrame:
    """Write the snapshot and the archive that continues ``old``; returns the ranked archive with ``_src``."""
    E.write_snapshot(spark, E.outlook_snapshot_row(outlook), f"{target}/aurora_forecast")
    ranked = global_rank(E.merge_archive(old, E.timeline_as_text(timeline), keep_source=True), E.archive_order())
    counts = E.write_archive(ranked, f"{target}/timeline")
    log.info("archive: %d events published to %s/timeline, %d from this run",
             counts["archive_total"], target, counts["fresh_rows"])
    return ranked


def backfill_refresh(spark: SparkSession, base: str, warehouse: str | None = None, out: str | None = None) -> DataFrame:
    """Load recorded responses, rebuild both marts from the raw tables and publish from the marts.

    The fresh timeline continues the newest published archive version; the
    result is the new archive with its rank. ``out`` gets the outlook snapshot
    and the archive; published versions are only read.
    """
    store = TableStore(spark, warehouse or run_dir(spark, "backfill_refresh"))
    now = spark.read.parquet(table_path(base, "feed_responses")).agg(F.max("requested_at")).scalar()
    outlook, timeline = _rebuild_marts(store, _load(spark, base, store), now)
    versions = read_versions(spark, base)
    newest = versions.files.agg(F.max("version_no")).scalar()
    old = versions.rows.where(F.col("version_no") == newest).withColumn("line_no", F.lit(0).cast("long"))
    return _publish(spark, outlook, timeline, old, out or run_dir(spark, "backfill_publication")).drop("_src")


#: Loads that can begin in one microsecond, for pulls and for responses each.
LOADS_AT_ONCE = 1 << 11


def in_order_taken(pulls: DataFrame, responses: DataFrame) -> DataFrame:
    """Landed pulls and responses as one landed table whose pull ids follow the time they were taken.

    An id holds the microsecond, then whether it was a pull, then its turn among
    those of one time by its own id. It stays the same whatever else is loaded.
    """
    both = pulls.withColumn("_pull", F.lit(1)).unionByName(responses.withColumn("_pull", F.lit(0)))
    loads = both.select("pulled_at", "_pull", "pull_id").distinct()
    turn = F.row_number().over(Window.partitionBy("pulled_at", "_pull").orderBy("pull_id")) - 1
    number = (F.unix_micros("pulled_at") * 2 + F.col("_pull")) * LOADS_AT_ONCE + turn
    numbered = both.join(loads.withColumn("_load", number), ["pulled_at", "_pull", "pull_id"])
    return numbered.withColumn("pull_id", F.col("_load")).select(*pulls.columns)


def full_history_refresh(spark: SparkSession, base: str, warehouse: str | None = None, out: str | None = None) -> DataFrame:
    """Load recorded responses together with the daily pulls, in the order taken, and publish from the marts.

    A late backfill so never overwrites newer data. The archive that continues
    the landed one is returned with its rank and, per event, the origin of its
    values: pull, response or archive.
    """
    store = TableStore(spark, warehouse or run_dir(spark, "full_history_refresh"))
    landed = {"FLR": landing.read_flare_pulls(spark, base), "CME": landing.read_cme_pulls(spark, base), "GST": landing.read_storm_pulls(spark, base)}
    now = latest_pulled_at(*landed.values())
    tables = R.merge_into_store(store, R.feed_batches(*(in_order_taken(pulls, land_responses(spark, base, feed)) for feed, pulls in landed.items())))
    outlook, timeline = _rebuild_marts(store, tables, now)
    old = A.read_archive_lines(spark, base)
    old.warn_skipped()
    ranked = _publish(spark, outlook, timeline, old.rows, out or run_dir(spark, "full_history_publication"))
    is_pull = F.floor(F.col("_pull_id") / LOADS_AT_ONCE) % 2 == 1
    origins = reduce(DataFrame.union, (tables[name].select(F.col(R.RAW_TABLES[name][0]).alias("event_id"), F.when(is_pull, "pull").otherwise("response").alias("origin"))
                                       for name in ("raw_flr", "raw_cme", "raw_gst")))
    return ranked.join(origins, "event_id", "left").select(
        *schemas.ARCHIVE_FIELDS, "rank", F.when(F.col("_src") == 1, F.col("origin")).otherwise("archive").alias("origin"))


def recorded_records(spark: SparkSession, base: str) -> DataFrame:
    """The records of all usable responses as landed pull records: feed, pull_id, pulled_at, payload_pos, record (JSON text).

    Each response covers a slice of dates; responses are parsed side by side.
    """
    def records(feed: str) -> DataFrame:
        landed = land_responses(spark, base, feed)
        fields = [c for c in landed.columns if c not in schemas.LANDING_COLUMNS]
        return landed.select(F.lit(feed).alias("feed"), *schemas.LANDING_COLUMNS, F.to_json(F.struct(*fields)).alias("record"))

    return reduce(DataFrame.union, map(records, EVENT_TYPES))


def _known_paths(fields: T.StructType, prefix: str = "") -> Iterator[str]:
    for field in fields:
        yield (path := f"{prefix}{field.name}")
        if isinstance(field.dataType, T.ArrayType):
            yield f"{path}[]"
            yield from _known_paths(field.dataType.elementType, f"{path}[].")


#: Fields that the loads keep as JSON text, whatever is inside.
OPAQUE_FIELDS = {"instruments", "linkedEvents", "sentNotifications"}


def feed_schema_report(spark: SparkSession, base: str) -> DataFrame:
    """Every path and value type inside the usable responses, how often and from when to when it was seen.

    Values are taken apart one level at a time, counted, and only objects and
    arrays go on. ``is_known`` tells whether the loads know the path; unknown
    fields are also logged.
    """
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    responses = spark.read.parquet(table_path(base, "feed_responses")).where("http_status = 200")
    values = responses.select("feed", "response_id", F.explode(json_array("body", T.VariantType())).alias("value"), F.lit("").alias("path"))
    kind = F.schema_of_variant("value")
    json_type = (F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").when(kind == "STRING", "string")
                 .when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null").otherwise("number"))
    counts = []
    while True:
        values = values.withColumn("json_type", json_type).checkpoint()
        counts.append(values.groupBy("feed", "path", "json_type").agg(
            F.count("*").alias("n_values"), F.min("response_id").alias("first_response_id"), F.max("response_id").alias("last_response_id")))
        inner = values.where("json_type IN ('object', 'array')")
        if inner.isEmpty():
            break
        fields = inner.where("json_type = 'object'").select(
            "feed", "response_id", "path", F.explode(F.try_variant_get("value", "$", "map<string,variant>")).alias("name", "value"))
        items = inner.where("json_type = 'array'").select(
            "feed", "response_id", F.explode(F.try_variant_get("value", "$", "array<variant>")).alias("value"), F.concat("path", F.lit("[]")).alias("path"))
        path = F.concat(F.when(F.col("path") == "", "").otherwise(F.concat("path", F.lit("."))), F.col("name"))
        values = fields.select("feed", "response_id", "value", path.alias("path")).union(items.select("feed", "response_id", "value", "path"))

    known = F.lit(False)
    for feed, record in RECORD_SCHEMAS.items():
        opaque = "|".join(sorted(OPAQUE_FIELDS & set(record.names)))
        known = known | (F.col("feed") == feed) & (F.col("path").isin("", *_known_paths(record)) | F.col("path").rlike(rf"^({opaque})[.\[]"))
    # A path can come from several levels: a name may hold a dot.
    report = reduce(DataFrame.union, counts).groupBy("feed", "path", "json_type").agg(
        F.sum("n_values").alias("n_values"), F.min("first_response_id").alias("first_response_id"),
        F.max("last_response_id").alias("last_response_id")).withColumn("is_known", known).checkpoint()
    for row in report.where("NOT is_known").select("feed", "path").distinct().orderBy("feed", "path").limit(REPORTED).collect():
        log.warning("%s: the loads do not know the field %s", row["feed"], row["path"])
    return report


#: Unknown fields that are named in the log; the report holds them all.
REPORTED = 100
