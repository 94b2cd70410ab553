"""Streams equal their batch jobs, whatever the batching, restarts or replays."""

import datetime as dt
import os

import builders
from pyspark.sql import functions as F

from heliofeed import schemas
from heliofeed.plans import exports, raw
from heliofeed.streaming import live as live_stream
from heliofeed.streaming import refresh

TABLES = {"flare_pulls": schemas.FLARE_PULLS, "cme_pulls": schemas.CME_PULLS, "storm_pulls": schemas.STORM_PULLS,
          "live_readings": schemas.LIVE_READINGS}


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def land(spark, source, target, upto=None, after=None, parts=4):
    """Copy landed tables into part-file folders in arrival order, optionally only a pull_id range."""
    for name, schema in TABLES.items():
        df = spark.read.schema(schema).parquet(f"{source}/{name}.parquet")
        key = "received_at" if name == "live_readings" else "pull_id"
        if upto is not None:
            df = df.where(F.col("pull_id") <= upto) if key == "pull_id" else df
        if after is not None:
            df = df.where(F.col("pull_id") > after) if key == "pull_id" else df.limit(0)
        df.repartitionByRange(parts, key).write.mode("append").parquet(f"{target}/{name}.parquet")
    src_archive = spark.read.parquet(f"{source}/archive_lines.parquet")
    if not os.path.exists(f"{target}/archive_lines.parquet"):
        src_archive.write.parquet(f"{target}/archive_lines.parquet")


def test_flare_stream_equals_batch_load_across_restart(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    landing = str(tmp_path / "landing")
    land(spark, base, landing, upto=1800)
    work = str(tmp_path / "w")
    refresh.flare_feed_stream(spark, landing, warehouse=work, checkpoint=f"{work}/cp", max_files_per_trigger=1)
    land(spark, base, landing, after=1800)
    streamed = refresh.flare_feed_stream(spark, landing, warehouse=work, checkpoint=f"{work}/cp",
                                         max_files_per_trigger=2)
    assert rows(streamed) == rows(raw.load_flare_feed(spark, base))


def test_replayed_batch_changes_nothing(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    landing = str(tmp_path / "landing")
    land(spark, base, landing)
    work = str(tmp_path / "w")
    first = rows(refresh.flare_feed_stream(spark, landing, warehouse=work, checkpoint=f"{work}/cp",
                                           max_files_per_trigger=1))
    commits = sorted(os.listdir(f"{work}/cp/commits"), key=lambda n: int(n) if n.isdigit() else -1)
    last = [n for n in commits if n.isdigit()][-1]
    # Made up for the test: the last batch's commit mark (and its local checksum) was lost.
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{work}/cp/commits/{name}"):
            os.remove(f"{work}/cp/commits/{name}")
    again = rows(refresh.flare_feed_stream(spark, landing, warehouse=work, checkpoint=f"{work}/cp"))
    assert again == first


def test_daily_refresh_never_caches_its_batches(spark, data_dir, tmp_path, monkeypatch):
    """Cached rows are many times larger than their file, and one task would read them all."""
    def refused(*_):
        raise AssertionError("a batch was cached")

    monkeypatch.setattr(type(spark.range(1)), "persist", refused)
    assert refresh.daily_refresh(spark, f"{data_dir}/sf0.001", warehouse=str(tmp_path / "w")).count() > 0


def test_daily_refresh_equals_batch_export(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    landing = str(tmp_path / "landing")
    land(spark, base, landing, parts=3)
    published = refresh.daily_refresh(spark, landing, warehouse=str(tmp_path / "w"), max_files_per_trigger=2)
    assert rows(published) == rows(exports.export_timeline_archive(spark, base))


def test_live_streams_do_not_depend_on_batching(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    landing = str(tmp_path / "landing")
    land(spark, base, landing, parts=5)
    one = rows(live_stream.live_kp_window_stream(spark, base, out=str(tmp_path / "a")))
    many = rows(live_stream.live_kp_window_stream(spark, landing, out=str(tmp_path / "b"), max_files_per_trigger=1))
    assert one == many
    o1 = rows(live_stream.live_outlook_stream(spark, base, out=str(tmp_path / "c")))
    o2 = rows(live_stream.live_outlook_stream(spark, landing, out=str(tmp_path / "d"), max_files_per_trigger=1))
    assert o1 == o2 and len(o1) == 1


def test_started_stream_picks_up_new_files(spark, data_dir, tmp_path):
    from heliofeed.streaming.refresh import start_flare_feed_stream

    base = f"{data_dir}/sf0.001"
    landing = str(tmp_path / "landing")
    land(spark, base, landing, upto=1800)
    work = str(tmp_path / "w")
    query = start_flare_feed_stream(spark, landing, work, f"{work}/cp", interval="1 second")
    try:
        query.processAllAvailable()
        land(spark, base, landing, after=1800)
        query.processAllAvailable()
    finally:
        query.stop()
    from heliofeed.sinks import TableStore
    stored = raw.stored_rows(TableStore(spark, work), "raw_flr")
    assert rows(raw.public(stored)) == rows(raw.load_flare_feed(spark, base))


def test_new_checkpoint_and_batch_load_keep_stored_records(spark, tmp_path):
    def note(df):
        return sorted((r.flrID, r.note) for r in df.collect())

    work = str(tmp_path / "w")
    first = builders.land(spark, str(tmp_path / "a"), flares=[builders.flare(1, 0, "A", note="old"), builders.flare(1, 1, "B")])
    second = builders.land(spark, str(tmp_path / "b"), flares=[builders.flare(2, 0, "A", note="new"), builders.flare(2, 1, "C")])
    raw.load_flare_feed(spark, first, warehouse=work)
    streamed = refresh.flare_feed_stream(spark, second, warehouse=work, checkpoint=str(tmp_path / "c1"))
    assert note(streamed) == [("A", "new"), ("B", None), ("C", None)]
    again = refresh.flare_feed_stream(spark, first, warehouse=work, checkpoint=str(tmp_path / "c2"))
    assert note(again) == [("A", "new"), ("B", None), ("C", None)]


def test_kp_windows_do_not_depend_on_file_order(spark, tmp_path):
    def reading(number, hour, value, received):
        return {"reading_id": number, "metric": "kp", "observed_time": dt.datetime(2026, 1, 1, hour), "value": value,
                "source": "estimated", "received_at": dt.datetime(2026, 1, received, 0, 5, tzinfo=dt.timezone.utc)}

    early, late = reading(1, 22, 8.0, 2), reading(2, 23, 1.0, 2)
    far = {**reading(3, 1, 3.0, 9), "observed_time": dt.datetime(2026, 1, 9)}
    landing = builders.land(spark, str(tmp_path / "l"), live=[late])
    for row in (far, early):
        rows_df = spark.createDataFrame([tuple(row[f.name] for f in schemas.LIVE_READINGS.fields)], schemas.LIVE_READINGS)
        live_stream.live_kp_window_stream(spark, landing, out=str(tmp_path / "o"))
        rows_df.write.mode("append").parquet(f"{landing}/live_readings.parquet")
    got = live_stream.live_kp_window_stream(spark, landing, out=str(tmp_path / "o")).collect()
    assert sorted((r.window_start.day, r.n_readings, r.kp_max) for r in got) == [(1, 2, 8.0), (9, 1, 3.0)]
