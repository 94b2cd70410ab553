"""Parallel backfill of the three event feeds from their web API.

The requested date range is cut into slices of ``slice_days``; each slice is
one input partition, fetched by one task, so a long backfill runs as many
parallel requests. Each record of a slice's response becomes one row holding
its JSON text and its position in the response; Spark then parses the text
with the feed's fixed schema, so the result has the landed-pull layout.

The transport is pluggable. ``http`` requests
``<url>/<FLR|CME|GST>?startDate=..&endDate=..&api_key=..`` with a timeout
and fails the task on an HTTP error; the key is passed as an option and never
logged. ``recorded`` reads responses saved earlier as JSON Lines under
``<folder>/feed=<FEED>/day=<yyyy-MM-dd>/``, one record per line, which lets a
backfill be replayed without a network.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import sys
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from heliofeed import schemas
from heliofeed.session import use_utc

FEED_SCHEMAS = {"FLR": schemas.FLARE_PULLS, "CME": schemas.CME_PULLS, "GST": schemas.STORM_PULLS}
SLICE_SCHEMA = "feed string, slice_start date, slice_end date, payload_pos bigint, record string"


class _Slice(InputPartition):
    def __init__(self, feed: str, start: dt.date, end: dt.date):
        super().__init__((feed, start.isoformat(), end.isoformat()))
        self.feed, self.start, self.end = feed, start, end


def date_slices(start: dt.date, end: dt.date, days: int) -> list[tuple[dt.date, dt.date]]:
    """Consecutive inclusive slices of at most ``days`` days covering [start, end]."""
    out, cur = [], start
    while cur <= end:
        last = min(end, cur + dt.timedelta(days=days - 1))
        out.append((cur, last))
        cur = last + dt.timedelta(days=1)
    return out


def _http_records(options: dict, feed: str, start: dt.date, end: dt.date) -> list:
    query = urllib.parse.urlencode({"startDate": start.isoformat(), "endDate": end.isoformat(),
                                    "api_key": options.get("api_key", "")})
    url = f"{options['url'].rstrip('/')}/{feed}?{query}"
    timeout = float(options.get("timeout_seconds", "30"))
    with urllib.request.urlopen(url, timeout=timeout) as response:
        payload = json.load(response)
    if not isinstance(payload, list):
        raise ValueError(f"{feed} {start}..{end}: the answer is not a list of records")
    return payload


def _recorded_records(options: dict, feed: str, start: dt.date, end: dt.date) -> Iterator:
    day = start
    while day <= end:
        folder = os.path.join(options["folder"], f"feed={feed}", f"day={day.isoformat()}")
        for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
            with open(part, encoding="utf-8") as lines:
                for line in lines:
                    if line.strip():
                        yield json.loads(line)
        day += dt.timedelta(days=1)


class FeedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        start = dt.date.fromisoformat(self.options["start_date"])
        end = dt.date.fromisoformat(self.options["end_date"])
        days = int(self.options.get("slice_days", "1"))
        feeds = [f.strip() for f in self.options.get("feeds", "FLR,CME,GST").split(",") if f.strip()]
        return [_Slice(feed, a, b) for feed in feeds for a, b in date_slices(start, end, days)]

    def read(self, partition: _Slice):
        transport = self.options.get("transport", "http")
        if transport == "http":
            records = _http_records(self.options, partition.feed, partition.start, partition.end)
        elif transport == "recorded":
            records = _recorded_records(self.options, partition.feed, partition.start, partition.end)
        else:
            raise ValueError(f"unknown transport {transport!r}")
        for pos, record in enumerate(records):
            yield (partition.feed, partition.start, partition.end, pos, json.dumps(record))


class FeedApiDataSource(DataSource):
    """``spark.read.format("heliofeed_feed_api")``: one row per fetched feed record."""

    @classmethod
    def name(cls) -> str:
        return "heliofeed_feed_api"

    def schema(self) -> str:
        return SLICE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FeedApiReader(dict(self.options))


def fetch_slices(spark: SparkSession, start, end, feeds=("FLR", "CME", "GST"), slice_days: int = 1,
                 **transport_options: str) -> DataFrame:
    """Raw fetched records: feed, slice bounds, position in the slice's response, JSON text."""
    use_utc(spark)
    # Ship this module's reader code with the tasks, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FeedApiDataSource)
    return (spark.read.format(FeedApiDataSource.name())
            .option("start_date", str(start)).option("end_date", str(end))
            .option("feeds", ",".join(feeds)).option("slice_days", str(slice_days))
            .options(**transport_options).load())


def trailing_window(as_of, days: int = 7) -> tuple[dt.date, dt.date]:
    """The daily pull's request window: ``days`` before ``as_of`` through ``as_of`` (eight dates by default)."""
    end = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    return end - dt.timedelta(days=days), end


def fetch_trailing_window(spark: SparkSession, as_of, days: int = 7, feeds=("FLR", "CME", "GST"),
                          **transport_options: str) -> DataFrame:
    """The daily pull: every feed for its trailing window, one slice per feed.

    The same bounds select the merged events a daily load covers
    (``trailing_window_events``).
    """
    start, end = trailing_window(as_of, days)
    return fetch_slices(spark, start, end, feeds=feeds, slice_days=days + 1, **transport_options)


def as_landed(fetched: DataFrame, feed: str, pull_id: int) -> DataFrame:
    """One feed's fetched records as one landed pull.

    ``pull_id`` comes from the same rising sequence as those of the daily pulls,
    so pulls before the fetch lose against it and later ones win. Records keep
    the order of their slices and of each response.
    """
    fields = [f for f in FEED_SCHEMAS[feed].fields if f.name not in schemas.LANDING_COLUMNS]
    place = F.shiftleft(F.unix_date("slice_start").cast("bigint"), 32) + F.col("payload_pos")
    rows = fetched.where(F.col("feed") == feed).select(
        F.lit(pull_id).cast("bigint").alias("pull_id"), F.current_timestamp().alias("pulled_at"), place.alias("payload_pos"),
        F.from_json("record", T.StructType(fields)).alias("r"))
    return rows.select("pull_id", "pulled_at", "payload_pos", "r.*")
