"""Space-weather analytics over the merged records.

Active regions, storm Kp summaries, CME analyses and model-run forecasts,
forecast verification against observed storms, class and impact rollups,
and the chains of linked events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliofeed.functions import (
    aurora_level,
    flare_letter,
    flare_magnitude,
    linked_activity_ids,
    month_text,
    parse_feed_time,
)
from heliofeed.plans import raw as R
from heliofeed.session import ensure_checkpoint_dir
from heliofeed.sources import landing


def _micros(c: Column) -> Column:
    return F.unix_micros(c.cast("timestamp"))


# -- active regions ---------------------------------------------------------------------
def active_region_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per active region: flares by class letter, CMEs, and the active period."""
    flares = R.merged_flares(landing.read_flare_pulls(spark, base), ["activeRegionNum", "classType", "beginTime"])
    cmes = R.merged_cmes(landing.read_cme_pulls(spark, base), ["activeRegionNum", "startTime"])
    letter = flare_letter("classType")
    rows = flares.select(
        F.col("activeRegionNum").alias("region"), F.lit(1).alias("is_flare"),
        letter.alias("letter"), parse_feed_time("beginTime").alias("t"),
    ).unionByName(cmes.select(
        F.col("activeRegionNum").alias("region"), F.lit(0).alias("is_flare"),
        F.lit(None).cast("string").alias("letter"), parse_feed_time("startTime").alias("t"),
    ))
    return rows.where(F.col("region").isNotNull()).groupBy("region").agg(
        F.count_if(F.col("is_flare") == 1).alias("n_flares"),
        F.count_if(F.col("letter") == "C").alias("n_c"),
        F.count_if(F.col("letter") == "M").alias("n_m"),
        F.count_if(F.col("letter") == "X").alias("n_x"),
        F.count_if(F.col("is_flare") == 0).alias("n_cmes"),
        F.min("t").alias("first_time"),
        F.max("t").alias("last_time"),
    )


# -- storms ------------------------------------------------------------------------------
def storm_peaks(storm_pulls: DataFrame) -> DataFrame:
    """Per storm with readings: counts, peak Kp, earliest time at the peak, first and last time."""
    kp = R.merged_kp(storm_pulls, ["gstID", "observedTime", "kpIndex"]).select(
        "gstID", parse_feed_time("observedTime").alias("t"), "kpIndex")
    peak_order = F.struct(F.col("kpIndex"), (-_micros(F.col("t"))).alias("_earlier"))
    return kp.groupBy("gstID").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count("kpIndex").alias("n_valid"),
        F.max("kpIndex").alias("kp_max"),
        F.max_by(F.when(F.col("kpIndex").isNotNull(), F.col("t")), peak_order).alias("peak_time"),
        F.min("t").alias("first_time"),
        F.max("t").alias("last_time"),
    )


def storm_kp_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per merged storm: Kp reading count, valid count, peak, time and aurora level at peak."""
    pulls = landing.read_storm_pulls(spark, base)
    storms = R.merged_storms(pulls, ["gstID"]).select("gstID")
    peaks = storm_peaks(pulls)
    joined = storms.join(peaks, "gstID", "left")
    return joined.select(
        F.col("gstID").alias("gst_id"),
        F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"),
        F.coalesce("n_valid", F.lit(0)).cast("bigint").alias("n_valid"),
        "kp_max", "peak_time", aurora_level("kp_max").alias("peak_level"), "first_time", "last_time",
    )


def top_storms(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` storms with the highest peak stored Kp, ranked 1..k."""
    pulls = landing.read_storm_pulls(spark, base)
    storms = R.merged_storms(pulls, ["startTime"]).select(
        F.col("gstID").alias("gst_id"), parse_feed_time("startTime").alias("start_time"))
    peaks = storm_peaks(pulls).where(F.col("kp_max").isNotNull()).select(F.col("gstID").alias("gst_id"), "kp_max")
    order = [F.col("kp_max").desc(), F.col("start_time").desc_nulls_last(), F.col("gst_id").asc()]
    top = storms.join(peaks, "gst_id").orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.select("gst_id", "start_time", "kp_max",
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


# -- CME analyses and model runs -----------------------------------------------------------
def best_analyses(cme_pulls: DataFrame) -> DataFrame:
    """Per CME: its most-accurate merged analysis with the latest time21_5 (NULL last), ties to greatest link."""
    analyses = R.merged_analyses(cme_pulls, ["activityID", "isMostAccurate", "time21_5", "speed", "type",
                                             "halfAngle", "latitude", "longitude"])
    flagged = analyses.where(F.col("isMostAccurate")).withColumn("t", parse_feed_time("time21_5"))
    order = F.struct(F.col("t").isNotNull(), F.col("t"), F.col("analysis_link"))
    fields = F.struct("analysis_link", "t", "speed", "type", "halfAngle", "latitude", "longitude")
    return flagged.groupBy("activityID").agg(F.max_by(fields, order).alias("b")).select(
        F.col("activityID").alias("cme_id"), F.col("b.analysis_link").alias("analysis_link"),
        F.col("b.t").alias("time_21_5"), F.col("b.speed").alias("speed"), F.col("b.type").alias("type"),
        F.col("b.halfAngle").alias("half_angle"), F.col("b.latitude").alias("latitude"),
        F.col("b.longitude").alias("longitude"))


def cme_best_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Each CME with its analysis flagged most accurate: speed, type, width and direction."""
    return best_analyses(landing.read_cme_pulls(spark, base))


def runs_with_cme(cme_pulls: DataFrame, columns: list[str]) -> DataFrame:
    """Merged runs with the CME of their merged analysis."""
    runs = R.merged_runs(cme_pulls, ["analysis_link", *columns])
    analyses = R.merged_analyses(cme_pulls, ["activityID"]).select("analysis_link", F.col("activityID").alias("cme_id"))
    return runs.join(analyses, "analysis_link")


def earth_arrival_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Per CME with model runs: run count, runs predicting arrival, earliest arrival, top Kp, glancing blow."""
    runs = runs_with_cme(landing.read_cme_pulls(spark, base), ["estimatedShockArrivalTime", "kp_90", "isEarthGB"])
    arrival = parse_feed_time("estimatedShockArrivalTime")
    return runs.groupBy("cme_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count("estimatedShockArrivalTime").alias("n_arrival_runs"),
        F.min(arrival).alias("first_arrival"),
        F.max("kp_90").alias("kp_90_max"),
        F.coalesce(F.bool_or(F.col("isEarthGB")), F.lit(False)).alias("any_glancing"),
    )


def nearest_targets(times: DataFrame, targets: DataFrame, tolerance: int) -> DataFrame:
    """For each distinct ``t_us`` of ``times``, the nearest target at most ``tolerance`` microseconds away.

    Ties go to the earlier target, then to the smaller ``tid``; times without
    a target in reach are left out. Time is cut into buckets as wide as the
    tolerance, and a target is copied into the buckets next to its own. Both
    sides are first reduced to one row per bucket and time, so however many
    events share a period, a bucket holds at most the distinct minutes of
    three tolerances. Ordered passes then carry the nearest target along; no
    pairs of times and targets are formed.
    """
    width = max(tolerance, 1)
    bucket = F.floor(F.col("t_us") / F.lit(width))
    rows = times.select(bucket.alias("bucket"), "t_us", F.lit(None).cast("string").alias("tid"), F.lit(True).alias("wanted")).unionByName(
        targets.select(F.explode(F.sequence(bucket - 1, bucket + 1)).alias("bucket"), "t_us", "tid", F.lit(False).alias("wanted")))
    points = rows.groupBy("bucket", "t_us").agg(F.min("tid").alias("tid"), F.bool_or("wanted").alias("wanted"))
    target = F.when(F.col("tid").isNotNull(), F.struct(F.col("t_us").alias("target_us"), F.col("tid").alias("target_id")))
    of_bucket = Window.partitionBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sides = points.select("t_us", "wanted", F.last(target, ignorenulls=True).over(of_bucket.orderBy("t_us")).alias("before"),
                          F.last(target, ignorenulls=True).over(of_bucket.orderBy(F.desc("t_us"))).alias("after")).where("wanted")
    wait = F.col("after.target_us") - F.col("t_us")
    nearest = F.when(F.col("before").isNull() | (wait < F.col("t_us") - F.col("before.target_us")), F.col("after")).otherwise(F.col("before"))
    return sides.select("t_us", nearest.alias("nearest")).where(
        F.abs(F.col("nearest.target_us") - F.col("t_us")) <= tolerance).select("t_us", "nearest.*")


def matched_runs(cme_pulls: DataFrame, storm_pulls: DataFrame, tolerance_hours: float = 24) -> DataFrame:
    """Each merged run with an arrival time, matched to the storm starting nearest to it.

    A storm counts if it starts within ``tolerance_hours`` of the predicted
    arrival (both ends included); ties go to the earlier start, then the
    smaller gst_id.
    """
    tol_us = int(tolerance_hours * 3_600_000_000)
    runs = runs_with_cme(cme_pulls, ["estimatedShockArrivalTime", "kp_90"]).where(
        F.col("estimatedShockArrivalTime").isNotNull()).select(
        "enlil_link", "cme_id", "kp_90", parse_feed_time("estimatedShockArrivalTime").alias("predicted_arrival"))
    storms = R.merged_storms(storm_pulls, ["startTime"]).select(
        F.col("gstID").alias("tid"), parse_feed_time("startTime").alias("start")).where(F.col("start").isNotNull())
    runs = runs.withColumn("t_us", _micros(F.col("predicted_arrival")))
    nearest = nearest_targets(runs.select("t_us"), storms.select("tid", _micros(F.col("start")).alias("t_us")), tol_us)
    return runs.join(nearest, "t_us", "left").select(
        "enlil_link", "cme_id", "predicted_arrival", "kp_90", F.col("target_id").alias("gst_id"),
        ((F.col("target_us") - F.col("t_us")) / F.lit(3_600_000_000.0)).alias("error_hours"))


def arrival_forecast_verification(spark: SparkSession, base: str, tolerance_hours: float = 24) -> DataFrame:
    """Each model run's predicted shock arrival matched to the nearest observed storm start."""
    return matched_runs(landing.read_cme_pulls(spark, base), landing.read_storm_pulls(spark, base),
                        tolerance_hours).drop("kp_90")


def enlil_kp_calibration(spark: SparkSession, base: str, tolerance_hours: float = 24) -> DataFrame:
    """Least-squares fit of matched storms' peak Kp on the runs' predicted kp_90.

    The pairs (one per matched run) are checkpointed once; the fit and the
    root-mean-square residual are then two small aggregations over them.
    """
    ensure_checkpoint_dir(spark)
    storms = landing.read_storm_pulls(spark, base)
    matched = matched_runs(landing.read_cme_pulls(spark, base), storms, tolerance_hours)
    peaks = storm_peaks(storms).select(F.col("gstID").alias("gst_id"), "kp_max")
    pairs = matched.where(F.col("gst_id").isNotNull() & F.col("kp_90").isNotNull()).join(peaks, "gst_id") \
        .where(F.col("kp_max").isNotNull()).select(F.col("kp_90").alias("x"), F.col("kp_max").alias("y")).checkpoint()
    fit = pairs.agg(F.count(F.lit(1)).alias("n_pairs"), F.regr_slope("y", "x").alias("slope"),
                    F.regr_intercept("y", "x").alias("intercept"))
    a, b = fit.select("intercept").scalar(), fit.select("slope").scalar()
    rmse = pairs.agg(F.sqrt(F.avg(F.pow(F.col("y") - (a + b * F.col("x")), 2)))).scalar()
    ok = (F.col("n_pairs") >= 2) & F.col("slope").isNotNull()
    return fit.select("n_pairs", F.when(ok, F.col("intercept")).alias("intercept"),
                      F.when(ok, F.col("slope")).alias("slope"), F.when(ok, rmse).alias("rmse"))


# -- rollups -----------------------------------------------------------------------------
def flare_class_monthly_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Flares per month and class letter, with month subtotals and a grand total."""
    flares = R.merged_flares(landing.read_flare_pulls(spark, base), ["beginTime", "classType"])
    letter = F.when(F.coalesce(F.col("classType"), F.lit("")) == "", F.lit("?")).otherwise(flare_letter("classType"))
    rows = flares.select(month_text(parse_feed_time("beginTime")).alias("month"), letter.alias("class_letter"),
                         flare_magnitude("classType").alias("mag"))
    rolled = rows.rollup("month", "class_letter").agg(
        F.count(F.lit(1)).alias("n_flares"), F.max("mag").alias("max_magnitude"),
        F.grouping_id().alias("_g"))
    return rolled.select(
        F.when(F.col("_g") == 3, F.lit("ALL")).otherwise(F.col("month")).alias("month"),
        F.when(F.col("_g") >= 1, F.lit("ALL")).otherwise(F.col("class_letter")).alias("class_letter"),
        "n_flares", "max_magnitude")


def impact_location_counts(spark: SparkSession, base: str) -> DataFrame:
    """Predicted impacts per place and arrival month, from each run's latest impact list."""
    impacts = R.merged_impacts(landing.read_cme_pulls(spark, base))
    return impacts.select("location", month_text(parse_feed_time("arrivalTime")).alias("month"),
                          "enlil_link", "isGlancingBlow").groupBy("location", "month").agg(
        F.count(F.lit(1)).alias("n_impacts"),
        F.count_distinct("enlil_link").alias("n_runs"),
        F.count_if(F.col("isGlancingBlow")).alias("n_glancing"),
    )


def cme_speed_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per CME start month: median, 90th and 99th percentile of best-analysis speed.

    Quantiles come from a bounded-memory sketch whose rank error is at most
    1/10000 of the month's count.
    """
    pulls = landing.read_cme_pulls(spark, base)
    speeds = best_analyses(pulls).where(F.col("speed").isNotNull()).select("cme_id", "speed")
    months = R.merged_cmes(pulls, ["startTime"]).select(
        F.col("activityID").alias("cme_id"), month_text(parse_feed_time("startTime")).alias("month"))
    q = speeds.join(months, "cme_id").groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("speed", [0.5, 0.9, 0.99], 10000).alias("p"))
    return q.select("month", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"))


# -- linked events -------------------------------------------------------------------------
def linked_pairs(spark: SparkSession, base: str) -> DataFrame:
    flares = R.merged_flares(landing.read_flare_pulls(spark, base), ["linkedEvents"]).select(
        F.col("flrID").alias("event_id"), F.lit("FLR").alias("event_type"), "linkedEvents")
    cmes = R.merged_cmes(landing.read_cme_pulls(spark, base), ["linkedEvents"]).select(
        F.col("activityID").alias("event_id"), F.lit("CME").alias("event_type"), "linkedEvents")
    storms = R.merged_storms(landing.read_storm_pulls(spark, base), ["linkedEvents"]).select(
        F.col("gstID").alias("event_id"), F.lit("GST").alias("event_type"), "linkedEvents")
    records = flares.unionByName(cmes).unionByName(storms)
    return records.select("event_id", "event_type", F.explode(linked_activity_ids("linkedEvents")).alias("linked_id")) \
        .distinct()


def linked_event_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Links between flares, CMEs and storms recorded in each merged event's linkedEvents."""
    return linked_pairs(spark, base)


def cme_transit_times(spark: SparkSession, base: str) -> DataFrame:
    """Sun-to-Earth transit of each linked CME and storm: hours from CME start to storm start.

    Links are those of ``linked_event_pairs`` between a stored CME and a
    stored storm, recorded on either side; each pair is counted once. The
    CME's best-analysis speed (NULL if it has none) comes along, so transit
    time can be set against launch speed.
    """
    pairs = linked_pairs(spark, base)
    cme_pulls = landing.read_cme_pulls(spark, base)
    cmes = R.merged_cmes(cme_pulls, ["startTime"]).select(
        F.col("activityID").alias("cme_id"), parse_feed_time("startTime").alias("cme_start"))
    storms = R.merged_storms(landing.read_storm_pulls(spark, base), ["startTime"]).select(
        F.col("gstID").alias("gst_id"), parse_feed_time("startTime").alias("storm_start"))
    links = pairs.where(F.col("event_type") == "CME").select(F.col("event_id").alias("cme_id"),
                                                               F.col("linked_id").alias("gst_id")) \
        .unionByName(pairs.where(F.col("event_type") == "GST").select(F.col("linked_id").alias("cme_id"),
                                                                      F.col("event_id").alias("gst_id"))) \
        .distinct()
    speeds = best_analyses(cme_pulls).select("cme_id", "speed")
    joined = links.join(cmes, "cme_id").join(storms, "gst_id").join(speeds, "cme_id", "left")
    hours = (_micros(F.col("storm_start")) - _micros(F.col("cme_start"))) / F.lit(3_600_000_000.0)
    return joined.select("cme_id", "gst_id", "cme_start", "storm_start", hours.alias("transit_hours"), "speed")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least node id of its connected component.

    Each round every node first takes the least label among itself and its
    neighbours, then jumps to the label of its label. Labels are always ids
    of the node's own component and only decrease, so they settle on the
    component's least id; the jump makes long chains settle in about
    log(diameter) rounds instead of one round per hop. The edge list is
    checkpointed once and each round's labels once, to the shared folder.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    both_ways = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).distinct().checkpoint()
    while True:
        offered = both_ways.join(labels, both_ways.src == labels.node).select(
            F.col("dst").alias("node"), "label", F.lit(None).cast("string").alias("own"))
        mine = labels.select("node", "label", F.col("label").alias("own"))
        hooked = mine.unionByName(offered).groupBy("node").agg(
            F.min("label").alias("label"), F.max("own").alias("own"))
        target = hooked.select(F.col("node").alias("t_node"), F.col("label").alias("t_label"))
        labels = hooked.join(target, hooked.label == target.t_node, "left").select(
            "node", F.least("label", F.coalesce("t_label", "label")).alias("label"), "own").checkpoint()
        if labels.where(F.col("label") < F.col("own")).limit(1).count() == 0:
            return labels.select("node", "label")


def linked_event_groups(spark: SparkSession, base: str) -> DataFrame:
    """Chains of related events: connected components of the recorded links."""
    ensure_checkpoint_dir(spark)
    pairs = linked_pairs(spark, base).select(F.col("event_id").alias("src"), F.col("linked_id").alias("dst")) \
        .checkpoint()
    keys = (R.merged_flares(landing.read_flare_pulls(spark, base), []).select(F.col("flrID").alias("node"))
            .unionByName(R.merged_cmes(landing.read_cme_pulls(spark, base), []).select(F.col("activityID").alias("node")))
            .unionByName(R.merged_storms(landing.read_storm_pulls(spark, base), []).select(F.col("gstID").alias("node"))))
    stored = keys.distinct().select("node", F.lit(True).alias("stored"))
    nodes = keys.unionByName(pairs.select(F.col("dst").alias("node"))).distinct()
    labels = connected_components(nodes, pairs)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").join(stored, "node", "left").select(
        F.col("node").alias("event_id"), F.col("label").alias("group_id"), "group_size",
        F.coalesce("stored", F.lit(False)).alias("stored"))


__all__ = [
    "active_region_activity",
    "arrival_forecast_verification",
    "cme_best_analysis",
    "cme_speed_quantiles",
    "cme_transit_times",
    "earth_arrival_forecasts",
    "enlil_kp_calibration",
    "flare_class_monthly_rollup",
    "impact_location_counts",
    "linked_event_groups",
    "linked_event_pairs",
    "storm_kp_summary",
    "top_storms",
]
