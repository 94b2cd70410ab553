"""Continuous loading of landed pulls, and the full daily refresh as a stream.

Landed pull files are read as a stream; each micro-batch is merged into the
raw tables. The merges keep the occurrence with the greatest (pull_id,
payload_pos, positions), so a batch holding several pulls, batches cut anywhere,
a replayed batch, a new checkpoint on an old warehouse or a restart all end in
the same tables. No record is dropped for lateness: there is no watermark,
because a revision of an old event must still win.

The refresh passes on only the events of the batch. The timeline mart and the
archive compare them with what they hold and rewrite the months that change.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from heliofeed import schemas
from heliofeed.operators.ranking import global_rank
from heliofeed.plans import exports as E
from heliofeed.plans import marts as M
from heliofeed.plans import raw as R
from heliofeed.plans import staging as S
from heliofeed.plans.months import archive_months
from heliofeed.session import run_dir
from heliofeed.sinks import KeyedTable, TableStore
from heliofeed.sources import archive as A
from heliofeed.sources import landing

log = logging.getLogger(__name__)


def _start(stream: DataFrame, handler, checkpoint: str, interval: str | None) -> StreamingQuery:
    """Start ``handler`` per micro-batch: every ``interval``, or once over all available input."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    _start(stream, handler, checkpoint, None).awaitTermination()


def start_flare_feed_stream(spark: SparkSession, base: str, warehouse: str, checkpoint: str,
                            interval: str = "1 hour") -> StreamingQuery:
    """Start the flare load as a long-running stream that checks for new landed files every ``interval``."""
    stream = landing.stream_landed(spark, base, "flare_pulls", schemas.FLARE_PULLS)
    return _start(stream, _flare_load(TableStore(spark, warehouse)), checkpoint, interval)


def _flare_load(store: TableStore):
    def load(batch: DataFrame, batch_id: int) -> None:
        R.merge_into_store(store, {"raw_flr": R.flare_occurrences(batch, checked=True)})

    return load


def flare_feed_stream(spark: SparkSession, base: str, warehouse: str | None = None,
                      checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert landed flare pulls into the raw flare table as they arrive.

    Progress is kept in ``checkpoint``; the raw table is written after every
    micro-batch. Returns the raw flare table once all available files are in.
    """
    root = warehouse or run_dir(spark, "flare_feed_stream")
    store = TableStore(spark, root)
    stream = landing.stream_landed(spark, base, "flare_pulls", schemas.FLARE_PULLS, max_files_per_trigger)
    checkpoint = checkpoint or f"{root}/_checkpoint"
    _run(stream, _flare_load(store), checkpoint)
    return R.public(R.stored_rows(store, "raw_flr"))


def _envelope(spark: SparkSession, base: str, max_files_per_trigger: int | None) -> DataFrame:
    """The three landed feeds as one stream: a feed tag and one record struct per feed."""
    feeds = [("FLR", "flr", "flare_pulls", schemas.FLARE_PULLS),
             ("CME", "cme", "cme_pulls", schemas.CME_PULLS),
             ("GST", "gst", "storm_pulls", schemas.STORM_PULLS)]
    out = None
    for tag, col, name, schema in feeds:
        s = landing.stream_landed(spark, base, name, schema, max_files_per_trigger)
        cols = [F.lit(tag).alias("feed")]
        for _, other, _, other_schema in feeds:
            if other == col:
                cols.append(F.struct(*[F.col(f.name) for f in schema.fields]).alias(other))
            else:
                cols.append(F.lit(None).cast(other_schema).alias(other))
        s = s.select(*cols)
        out = s if out is None else out.unionByName(s)
    return out


#: Events of the timeline by raw table: its key, and the staging relation that the timeline reads.
TIMELINE_FEEDS = {"raw_flr": "stg_flares", "raw_cme": "stg_cmes", "raw_gst": "stg_storms"}


def refresh_batch(store: TableStore, published: str, batch: DataFrame, now=None) -> None:
    """Load one micro-batch, then bring marts, snapshot and archive up to date with its events.

    The events are read back from the raw tables, so a batch that failed half
    way is completed when it comes again, and one that is already in changes
    nothing.
    """
    spark = store.spark
    # Not cached: landed records repeat, so a file of 128 MB can be gigabytes of rows in memory, all in one task.
    flares = batch.where(F.col("feed") == "FLR").select("flr.*")
    cmes = batch.where(F.col("feed") == "CME").select("cme.*")
    storms = batch.where(F.col("feed") == "GST").select("gst.*")
    newest = batch.agg(F.max(F.coalesce("flr.pulled_at", "cme.pulled_at", "gst.pulled_at"))).first()[0]
    batches = R.feed_batches(flares, cmes, storms)
    written = R.merge_into_store(store, batches)
    events = [S.STAGING_VIEWS[view][1](R.public(R.raw_table(store, table).matching(batches[table])))
              for table, view in TIMELINE_FEEDS.items()]
    timeline = M.event_timeline_from(*events).checkpoint()
    # The outlook is stamped with the newest pull in the batch, so a replay is identical.
    stamp = M.instant(now) if now is not None else F.lit(newest).cast("timestamp")

    def publish_outlook() -> None:
        outlook = store.overwrite("aurora_forecast", M.aurora_outlook_from(S.stage_kp_from(R.public(written["raw_gst_kp_index"])), stamp))
        E.write_snapshot(spark, E.outlook_snapshot_row(outlook), f"{published}/aurora_forecast")

    with ThreadPoolExecutor(max_workers=3) as pool:
        outlook = pool.submit(publish_outlook)
        mart = pool.submit(timeline_mart(store).merge, timeline)
        months = pool.submit(archive_months(spark, _archive_path(published)).merge, E.timeline_as_text(timeline))
        outlook.result()
        log.info("refresh: %d parts of the timeline and %d months of the archive rewritten", len(mart.result()), len(months.result()))


def timeline_mart(store: TableStore) -> KeyedTable:
    return store.keyed("space_weather_timeline", schemas.TIMELINE, "event_id")


def _archive_path(published: str) -> str:
    return f"{published}/timeline"


def _continue_archive(store: TableStore, published: str, base: str) -> None:
    """Start the published archive from the landed one, before anything else is stored.

    A store with events but without its archive has lost history; that is an error.
    """
    months = archive_months(store.spark, _archive_path(published))
    if months.exists():
        return
    if any(R.raw_table(store, name).exists() for name in TIMELINE_FEEDS):
        raise RuntimeError(f"the published archive is missing: {months.path}")
    old = A.read_archive_lines(store.spark, base)
    old.warn_skipped()
    months.merge(E.current_archive_rows(old.rows))
    months.create()


def start_daily_refresh(spark: SparkSession, base: str, warehouse: str, checkpoint: str,
                        interval: str | None = "1 day", now=None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the refresh as a long-running stream: each ``interval``, load new pulls and republish.

    With ``interval=None`` it processes all available input once and stops.
    """
    store, published = TableStore(spark, f"{warehouse}/tables"), f"{warehouse}/published"
    _continue_archive(store, published, base)
    return _start(_envelope(spark, base, max_files_per_trigger), lambda batch, _: refresh_batch(store, published, batch, now),
                  checkpoint, interval)


def daily_refresh(spark: SparkSession, base: str, warehouse: str | None = None,
                  checkpoint: str | None = None, now=None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Load, stage, build marts and publish the archive for each new batch of landed pulls.

    Restartable from ``checkpoint``; a replayed batch changes nothing. Returns
    the archive published after the last batch, ranked newest first.
    """
    root = warehouse or run_dir(spark, "daily_refresh")
    start_daily_refresh(spark, base, root, checkpoint or f"{root}/_checkpoint", None, now, max_files_per_trigger).awaitTermination()
    archive = archive_months(spark, _archive_path(f"{root}/published")).rows()
    return global_rank(archive.select(*schemas.ARCHIVE_FIELDS), E.archive_order())
