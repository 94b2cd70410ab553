"""Key and time checks that protect a load.

``require_key`` makes the write job itself fail on a record without its key,
so nothing is committed. ``missing_keys`` and ``invalid_feed_times`` list the
offending records instead, so they can be quarantined before loading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliofeed.functions import feed_time_valid


def require_key(df: DataFrame, key: str, entity: str) -> DataFrame:
    """Raise during execution when ``key`` is NULL; otherwise pass rows through."""
    checked = F.when(
        F.col(key).isNull(),
        F.raise_error(F.lit(f"{entity} record without {key}")),
    ).otherwise(F.col(key))
    return df.withColumn(key, checked)


def _pos(c: str) -> Column:
    return F.col(c).cast("string")


def missing_keys(flares: DataFrame, cmes: DataFrame, storms: DataFrame) -> DataFrame:
    """One row per record or nested element without its key.

    Output: entity, pull_id, payload_pos, path (``""`` for the record itself,
    else e.g. ``cmeAnalyses[1].enlilList[0]``), parent_key (nearest non-NULL
    enclosing key, or NULL). An empty string is a key.
    """
    null_str = F.lit(None).cast("string")
    flare = flares.where(F.col("flrID").isNull()).select(
        F.lit("flare").alias("entity"), "pull_id", "payload_pos", F.lit("").alias("path"),
        null_str.alias("parent_key"))
    storm = storms.where(F.col("gstID").isNull()).select(
        F.lit("storm").alias("entity"), "pull_id", "payload_pos", F.lit("").alias("path"),
        null_str.alias("parent_key"))
    cme = cmes.where(F.col("activityID").isNull()).select(
        F.lit("cme").alias("entity"), "pull_id", "payload_pos", F.lit("").alias("path"),
        null_str.alias("parent_key"))
    analyses = cmes.select("pull_id", "payload_pos", "activityID",
                           F.posexplode("cmeAnalyses").alias("ap", "a"))
    analysis = analyses.where(F.col("a.link").isNull()).select(
        F.lit("analysis").alias("entity"), "pull_id", "payload_pos",
        F.concat(F.lit("cmeAnalyses["), _pos("ap"), F.lit("]")).alias("path"),
        F.col("activityID").alias("parent_key"))
    runs = analyses.select("pull_id", "payload_pos", "activityID", "ap",
                           F.col("a.link").alias("analysis_link"),
                           F.posexplode("a.enlilList").alias("rp", "r"))
    run = runs.where(F.col("r.link").isNull()).select(
        F.lit("run").alias("entity"), "pull_id", "payload_pos",
        F.concat(F.lit("cmeAnalyses["), _pos("ap"), F.lit("].enlilList["), _pos("rp"), F.lit("]")).alias("path"),
        F.coalesce("analysis_link", "activityID").alias("parent_key"))
    return flare.unionByName(cme).unionByName(storm).unionByName(analysis).unionByName(run).dropDuplicates(
        ["pull_id", "payload_pos", "path", "entity"])


def _time_checks(df: DataFrame, feed: str, fields: list[tuple[str, Column]]) -> DataFrame:
    """Unpivot (path, value) pairs and keep values that are not valid feed times."""
    pairs = F.explode(F.array(*[F.struct(F.lit(path).alias("field"), value.alias("value"))
                                for path, value in fields]))
    return df.select("pull_id", "payload_pos", pairs.alias("p")).select(
        F.lit(feed).alias("feed"), "pull_id", "payload_pos", "p.field", "p.value",
    ).where(~feed_time_valid(F.col("value")))


def invalid_feed_times(flares: DataFrame, cmes: DataFrame, storms: DataFrame) -> DataFrame:
    """Every feed time value that is not NULL and not a real yyyy-MM-ddTHH:mmZ minute.

    Output: feed, pull_id, payload_pos, field (a path with 0-based positions
    such as ``cmeAnalyses[0].time21_5``), value.
    """
    flr = _time_checks(flares, "FLR", [(c, F.col(c)) for c in
                                       ("beginTime", "peakTime", "endTime", "submissionTime")])
    cme = _time_checks(cmes, "CME", [(c, F.col(c)) for c in ("startTime", "submissionTime")])
    gst = _time_checks(storms, "GST", [(c, F.col(c)) for c in ("startTime", "submissionTime")])

    analyses = cmes.select("pull_id", "payload_pos", F.posexplode("cmeAnalyses").alias("ap", "a"))
    a_prefix = F.concat(F.lit("cmeAnalyses["), _pos("ap"), F.lit("]."))
    a_bad = analyses.select(
        "pull_id", "payload_pos",
        F.explode(F.array(
            F.struct(F.concat(a_prefix, F.lit("time21_5")).alias("field"), F.col("a.time21_5").alias("value")),
            F.struct(F.concat(a_prefix, F.lit("submissionTime")).alias("field"),
                     F.col("a.submissionTime").alias("value")),
        )).alias("p"),
    )
    runs = analyses.select("pull_id", "payload_pos", "ap", F.posexplode("a.enlilList").alias("rp", "r"))
    r_prefix = F.concat(F.lit("cmeAnalyses["), _pos("ap"), F.lit("].enlilList["), _pos("rp"), F.lit("]."))
    r_bad = runs.select(
        "pull_id", "payload_pos",
        F.explode(F.array(
            F.struct(F.concat(r_prefix, F.lit("modelCompletionTime")).alias("field"),
                     F.col("r.modelCompletionTime").alias("value")),
            F.struct(F.concat(r_prefix, F.lit("estimatedShockArrivalTime")).alias("field"),
                     F.col("r.estimatedShockArrivalTime").alias("value")),
        )).alias("p"),
    )
    impacts = runs.select("pull_id", "payload_pos", "ap", "rp", F.posexplode("r.impactList").alias("ip", "i"))
    i_bad = impacts.select(
        "pull_id", "payload_pos",
        F.struct(
            F.concat(r_prefix, F.lit("impactList["), _pos("ip"), F.lit("].arrivalTime")).alias("field"),
            F.col("i.arrivalTime").alias("value"),
        ).alias("p"),
    )
    kp = storms.select("pull_id", "payload_pos", F.posexplode("allKpIndex").alias("kp", "k")).select(
        "pull_id", "payload_pos",
        F.struct(F.concat(F.lit("allKpIndex["), _pos("kp"), F.lit("].observedTime")).alias("field"),
                 F.col("k.observedTime").alias("value")).alias("p"),
    )
    nested = a_bad.unionByName(r_bad).unionByName(i_bad).select(
        F.lit("CME").alias("feed"), "pull_id", "payload_pos", "p.field", "p.value")
    kp_bad = kp.select(F.lit("GST").alias("feed"), "pull_id", "payload_pos", "p.field", "p.value")
    nested_bad = nested.unionByName(kp_bad).where(~feed_time_valid(F.col("value")))
    return flr.unionByName(cme).unionByName(gst).unionByName(nested_bad).dropDuplicates(
        ["feed", "pull_id", "payload_pos", "field"])
