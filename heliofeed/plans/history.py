"""Jobs over the whole landing history: compaction, published outlooks, and causes of storms."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliofeed import schemas
from heliofeed.functions import aurora_level, flare_letter, flare_magnitude, parse_feed_time
from heliofeed.operators.merge import latest_per_key
from heliofeed.operators.ranking import global_rank
from heliofeed.plans import raw as R
from heliofeed.plans.analytics import best_analyses, linked_pairs
from heliofeed.session import ensure_checkpoint_dir, run_dir
from heliofeed.sources import landing

log = logging.getLogger(__name__)

#: Flare classes from weak to strong.
CLASS_LETTERS = "ABCMX"


def _changed(pulls: DataFrame, key: str) -> DataFrame:
    """pull_id, payload_pos and key of the records that differ from the event's record before them.

    Records are compared by digest with the one ranked just before, so neither
    whole records nor all records of one event meet in a task.
    """
    fields = [c for c in pulls.columns if c not in schemas.LANDING_COLUMNS]
    digest = F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256)
    records = pulls.select(F.col(key).alias("event_id"), "pull_id", "payload_pos", digest.alias("digest")).dropDuplicates(["pull_id", "payload_pos"])
    ranked = global_rank(records, [F.col("event_id"), F.col("pull_id"), F.col("payload_pos")], "place")
    before = ranked.select((F.col("place") + 1).alias("place"), F.col("event_id").alias("last_id"), F.col("digest").alias("last_digest"))
    same = F.col("event_id").eqNullSafe(F.col("last_id")) & F.col("digest").eqNullSafe(F.col("last_digest"))
    return ranked.join(before, "place", "left").where(~same).select("pull_id", "payload_pos", "event_id")


def compact_landing_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Keep the landed records that brought something new; list them by feed.

    A record stays if it is its event's first or differs from the one before.
    The kept records are written to ``out`` as landed tables, which every load
    reads like the originals: after any pull the latest records are the same.
    """
    target, kept = out or run_dir(spark, "compact_landing_history"), []
    for feed, name, key, read in (("FLR", "flare_pulls", "flrID", landing.read_flare_pulls),
                                  ("CME", "cme_pulls", "activityID", landing.read_cme_pulls),
                                  ("GST", "storm_pulls", "gstID", landing.read_storm_pulls)):
        pulls = read(spark, base)
        new = _changed(pulls, key).checkpoint()
        records = pulls.join(new.select("pull_id", "payload_pos"), ["pull_id", "payload_pos"], "left_semi").dropDuplicates(["pull_id", "payload_pos"])
        records.select(*pulls.columns).write.parquet(landing.table_path(target, name))
        log.info("%s: %d of %d landed rows kept in %s", feed, new.count(), pulls.count(), target)
        kept.append(new.select(F.lit(feed).alias("feed"), "pull_id", "payload_pos", "event_id"))
    return kept[0].union(kept[1]).union(kept[2])


def _first_at_or_after(sorted_values: Column, value: Column) -> Column:
    """The place of the first of ``sorted_values`` that is not below ``value``, by halving."""
    def halve(range_: Column, _: Column) -> Column:
        low, high = range_["low"], range_["high"]
        middle = F.shiftright(low + high, 1)
        below = F.get(sorted_values, middle) < value
        return (F.when(low >= high, range_).when(below, F.struct((middle + 1).alias("low"), high.alias("high")))
                .otherwise(F.struct(low.alias("low"), middle.alias("high"))))

    whole = F.struct(F.lit(0).alias("low"), F.size(sorted_values).alias("high"))
    return F.aggregate(F.sequence(F.lit(0), F.ceil(F.log2(F.size(sorted_values) + 1)).cast("int")), whole, halve)["low"]


def outlook_publication_history(spark: SparkSession, base: str) -> DataFrame:
    """The outlook that each successful storm pull published, beside the live Kp known at that moment.

    A stored reading holds for a range of runs, from the pull that brought it
    to the one that revised it. Each range goes to two overlapping blocks of
    runs, whose newest reading is found first; only blocks are spread over runs.
    """
    runs = landing.read_pull_log(spark, base).where("feed = 'GST' AND status = 'ok'").select("pull_id", "pulled_at")
    by_id = runs.withColumn("run", F.row_number().over(Window.orderBy("pull_id")) - 1)
    ids = F.sort_array(runs.agg(F.collect_list("pull_id")).scalar())
    kp = latest_per_key(R.kp_occurrences(landing.read_storm_pulls(spark, base)), ["kp_id", "_pull_id"], ["_payload_pos"])
    first = kp.select("_pull_id").distinct().withColumn("ids", ids).select("_pull_id", _first_at_or_after(F.col("ids"), F.col("_pull_id")).alias("first"))
    until = F.coalesce(F.lead("first").over(Window.partitionBy("kp_id").orderBy("_pull_id")), F.size(ids))
    ranges = kp.join(first, "_pull_id").withColumn("until", until).where("first < until")
    level = F.floor(F.log2(F.col("until") - F.col("first"))).cast("int")
    size = F.expr("shiftleft(1, level)")
    reading = F.struct(parse_feed_time("observedTime").alias("time"), "kp_id", F.col("kpIndex").alias("kp"))
    blocks = ranges.withColumns({"level": level, "reading": reading}).select(
        size.alias("size"), F.explode(F.array(F.col("first"), F.col("until") - size)).alias("start"), "reading")
    stored = (blocks.groupBy("size", "start").agg(F.max("reading").alias("reading"))
              .select(F.explode(F.sequence(F.col("start"), F.col("start") + F.col("size") - 1)).alias("run"), "reading")
              .groupBy("run").agg(F.max("reading").alias("stored")))

    by_time = runs.select("pull_id", (F.row_number().over(Window.orderBy("pulled_at", "pull_id")) - 1).alias("moment"))
    times = F.sort_array(runs.agg(F.collect_list("pulled_at")).scalar())
    newest = F.max(F.struct("observed_time", "received_at", "reading_id", "value"))
    live = (landing.read_live_readings(spark, base).where("metric = 'kp' AND value IS NOT NULL").withColumn("times", times)
            .groupBy(_first_at_or_after(F.col("times"), F.col("received_at")).alias("moment")).agg(newest.alias("live")))
    # One row per run from here on.
    known = by_time.join(live, "moment", "left").select(
        "pull_id", F.max("live").over(Window.orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)).alias("live"))
    age = F.floor((F.unix_micros("pulled_at") - F.unix_micros(F.col("stored.time").cast("timestamp"))) / 60_000_000).cast("long")
    return by_id.join(stored, "run", "left").join(known, "pull_id").select(
        "pull_id", "pulled_at", F.col("stored.time").alias("stored_time"), F.col("stored.kp").alias("stored_kp"),
        F.when(F.col("stored").isNotNull(), aurora_level("stored.kp")).alias("stored_chance"), age.alias("age_minutes"),
        F.col("live.observed_time").alias("live_time"), F.col("live.value").alias("live_kp"),
        F.when(F.col("live").isNotNull(), aurora_level("live.value")).alias("live_chance"))


def storm_causes(spark: SparkSession, base: str) -> DataFrame:
    """Each storm with its linked CMEs and the flares linked with those, the fastest and the strongest by name."""
    ensure_checkpoint_dir(spark)
    pairs = linked_pairs(spark, base).select("event_id", "linked_id")
    links = pairs.union(pairs.select("linked_id", "event_id")).distinct().checkpoint()
    cme_pulls = landing.read_cme_pulls(spark, base)
    storms = R.merged_storms(landing.read_storm_pulls(spark, base), ["startTime"]).select(
        F.col("gstID").alias("gst_id"), parse_feed_time("startTime").alias("start_time"))
    cmes = R.merged_cmes(cme_pulls, []).select(F.col("activityID").alias("cme_id")).join(
        best_analyses(cme_pulls).select("cme_id", "speed"), "cme_id", "left")
    flares = R.merged_flares(landing.read_flare_pulls(spark, base), ["classType"]).select(
        F.col("flrID").alias("flr_id"), F.col("classType").alias("class_type"))

    of_storm = links.select(F.col("event_id").alias("gst_id"), F.col("linked_id").alias("cme_id")).join(storms.select("gst_id"), "gst_id").join(cmes, "cme_id").checkpoint()
    fastest = F.min(F.when(F.col("speed").isNotNull(), F.struct((-F.col("speed")).alias("s"), "cme_id", "speed")))
    by_cme = of_storm.groupBy("gst_id").agg(F.count("*").alias("n_cmes"), fastest.alias("cme"))

    of_cme = links.select(F.col("event_id").alias("cme_id"), F.col("linked_id").alias("flr_id")).join(flares, "flr_id")
    strength, magnitude = F.instr(F.lit(CLASS_LETTERS), flare_letter("class_type")), flare_magnitude("class_type")
    competes = (strength > 0) & (F.length("class_type") > 0)
    strongest = F.min(F.when(competes, F.struct((-strength).alias("s"), magnitude.isNull().alias("u"), (-magnitude).alias("m"), "flr_id", "class_type")))
    by_flare = (of_storm.select("gst_id", "cme_id").join(of_cme, "cme_id").select("gst_id", "flr_id", "class_type").distinct()
                .groupBy("gst_id").agg(F.count("*").alias("n_flares"), strongest.alias("flare")))
    return storms.join(by_cme, "gst_id", "left").join(by_flare, "gst_id", "left").select(
        "gst_id", "start_time", F.coalesce("n_cmes", F.lit(0).cast("long")).alias("n_cmes"), F.coalesce("n_flares", F.lit(0).cast("long")).alias("n_flares"),
        F.col("cme.cme_id").alias("cme_id"), F.col("cme.speed").alias("cme_speed"),
        F.col("flare.flr_id").alias("flr_id"), F.col("flare.class_type").alias("class_type"))
