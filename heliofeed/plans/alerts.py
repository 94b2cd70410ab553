"""Warnings and alerts: messages sent about events, storm warnings, and how events changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliofeed.functions import describe_cme, describe_flare, describe_storm, flare_magnitude, parse_feed_time
from heliofeed.functions.json_arrays import json_array
from heliofeed.operators.merge import latest_per_key
from heliofeed.plans import raw as R
from heliofeed.sources import landing


def _text(item: str, field: str) -> Column:
    """A field of a JSON object if it holds text, else NULL."""
    is_text = F.schema_of_variant(F.try_variant_get(item, f"$.{field}", "variant")) == "STRING"
    return F.when(is_text, F.try_variant_get(item, f"$.{field}", "string"))


def alert_messages(spark: SparkSession, base: str) -> DataFrame:
    """Each alert message with the number of events it names and its delay after the first of them."""
    merged = [
        ("FLR", "flrID", "beginTime", R.merged_flares(landing.read_flare_pulls(spark, base), ["beginTime", "sentNotifications"])),
        ("CME", "activityID", "startTime", R.merged_cmes(landing.read_cme_pulls(spark, base), ["startTime", "sentNotifications"])),
        ("GST", "gstID", "startTime", R.merged_storms(landing.read_storm_pulls(spark, base), ["startTime", "sentNotifications"])),
    ]
    named = None
    for kind, key, time, records in merged:
        items = records.select(F.lit(kind).alias("kind"), F.col(key).alias("event_id"), parse_feed_time(time).alias("event_time"),
                               F.explode(json_array("sentNotifications", T.VariantType())).alias("item"))
        named = items if named is None else named.unionByName(items)
    named = named.select("kind", "event_id", "event_time", _text("item", "messageID").alias("message_id"),
                         _text("item", "messageIssueTime").alias("issued")).where("message_id <> ''")
    # A message about very many events is first reduced to one row per event.
    events = named.groupBy("message_id", "kind", "event_id").agg(
        F.min(parse_feed_time("issued")).alias("issued_at"), F.min("event_time").alias("event_time"))
    messages = events.groupBy("message_id").agg(
        F.min("issued_at").alias("issued_at"),
        *(F.count_if(F.col("kind") == kind).alias(name) for kind, name in (("FLR", "n_flares"), ("CME", "n_cmes"), ("GST", "n_storms"))),
        F.min("event_time").alias("first_event_time"))
    return messages.withColumn("delay_minutes", F.timestamp_diff("MINUTE", "first_event_time", "issued_at"))


def covering_blocks(first: Column, end: Column, longest: int) -> Column:
    """The fewest blocks that together cover the minutes from ``first`` up to ``end``, without overlaps.

    A block (level, block) holds 2**level minutes from a multiple of its
    length. An interval of at most ``longest`` minutes has two per level at
    most; an empty one has none.
    """
    found = []
    for level in range(longest.bit_length()):
        low, high = -F.shiftright(-first, level), F.shiftright(end, level)
        for odd, block in ((low, low), (high, high - 1)):
            found.append(F.when((low < high) & (odd.bitwiseAND(F.lit(1)) == 1),
                                F.struct(F.lit(level).alias("level"), block.alias("block"))))
    return F.filter(F.array(*found), lambda b: b.isNotNull())


def storm_warning_times(spark: SparkSession, base: str, tolerance_hours: float = 24) -> DataFrame:
    """Every storm with the model runs that predicted it beforehand, and how early the first one did.

    A run warns of all storms that start within the tolerance of its predicted
    arrival and after its completion: an interval of minutes. Runs are summed
    up per block of minutes that their intervals consist of, and a storm's
    minute lies in one block of each level. So each storm start reads a dozen
    sums, however many runs there are, and no pairs of runs and storms are
    formed.
    """
    storms = R.merged_storms(landing.read_storm_pulls(spark, base), ["startTime"]).select(
        F.col("gstID").alias("gst_id"), parse_feed_time("startTime").alias("start_time"))
    runs = R.merged_runs(landing.read_cme_pulls(spark, base), ["modelCompletionTime", "estimatedShockArrivalTime"]).select(
        "enlil_link", parse_feed_time("modelCompletionTime").alias("completed"),
        parse_feed_time("estimatedShockArrivalTime").alias("arrival"))
    tolerance = int(60 * tolerance_hours)
    longest = 2 * tolerance + 1

    def minutes(time: str) -> Column:
        return F.floor(F.unix_seconds(F.col(time).cast("timestamp")) / 60)

    warned_of = covering_blocks(F.greatest(minutes("arrival") - tolerance, minutes("completed") + 1),
                                minutes("arrival") + tolerance + 1, longest)
    warnings = runs.where("completed IS NOT NULL AND arrival IS NOT NULL").select(
        "completed", "enlil_link", F.inline(warned_of)).groupBy("level", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("completed", "enlil_link")).alias("earliest"))
    starts = storms.select(F.col("start_time").alias("start")).where("start IS NOT NULL").distinct()
    blocks = F.array(*(F.struct(F.lit(level).alias("level"), F.shiftright(minutes("start"), level).alias("block"))
                       for level in range(longest.bit_length())))
    warned = starts.select("start", F.inline(blocks)).join(warnings, ["level", "block"]).groupBy("start").agg(
        F.sum("n").alias("n_warnings"), F.min("earliest").alias("earliest"))
    return storms.join(warned, F.col("start_time") == F.col("start"), "left").select(
        "gst_id", "start_time", F.coalesce("n_warnings", F.lit(0)).cast("long").alias("n_warnings"),
        F.col("earliest.completed").alias("first_warning"), F.col("earliest.enlil_link").alias("enlil_link"),
        (F.timestamp_diff("SECOND", "earliest.completed", "start_time") / 3600).alias("lead_hours"))


def event_change_history(spark: SparkSession, base: str) -> DataFrame:
    """Every state that an event's timeline entry has had, with the pulls between which it was current.

    Upserts keep only the newest state; this reads all landed pulls. An event
    has at most one row per pull when its states are put in order.
    """
    def sent(pulls: DataFrame, key: str, *fields: str) -> DataFrame:
        rows = pulls.select("pull_id", "payload_pos", F.col(key).alias("event_id"), *fields)
        return latest_per_key(rows, ["pull_id", "event_id"], ["payload_pos"])

    def states(rows: DataFrame, kind: str, time: str, description: Column, severity: Column) -> DataFrame:
        return rows.select("pull_id", "event_id", F.lit(kind).alias("event_type"), F.struct(
            parse_feed_time(time).alias("event_time"), description.alias("description"), severity.alias("severity_score")).alias("state"))

    none = F.lit(None).cast("double")
    flares = sent(landing.read_flare_pulls(spark, base), "flrID", "peakTime", "classType")
    cmes = sent(landing.read_cme_pulls(spark, base), "activityID", "startTime", "sourceLocation")
    storms = sent(landing.read_storm_pulls(spark, base), "gstID", "startTime")
    rows = (states(flares, "FLR", "peakTime", describe_flare("classType"), flare_magnitude("classType"))
            .unionByName(states(cmes, "CME", "startTime", describe_cme("sourceLocation"), none))
            .unionByName(states(storms, "GST", "startTime", describe_storm(), none)))
    of_event = Window.partitionBy("event_type", "event_id").orderBy("pull_id")
    changed = rows.withColumn("before", F.lag("state").over(of_event)).where(
        F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before")))
    return changed.select("event_id", F.row_number().over(of_event).cast("long").alias("revision_no"), "event_type", "state.*",
                          F.col("pull_id").alias("from_pull_id"), F.lead("pull_id").over(of_event).alias("to_pull_id"))
