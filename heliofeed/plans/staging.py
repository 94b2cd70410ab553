"""Staging: every raw row becomes exactly one typed, renamed row.

Nothing is trimmed or recased. Feed time text is parsed strictly, so a bad
value stops the job rather than turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeed import schemas
from heliofeed.functions import flare_letter, flare_magnitude, parse_feed_time
from heliofeed.plans import raw as R
from heliofeed.sources import landing


def stage(raw: DataFrame, renames, times, table: str) -> DataFrame:
    cols = []
    for src, dst in renames:
        c = parse_feed_time(src, f"{table}.{src}") if src in times else F.col(src)
        cols.append(c.alias(dst))
    return raw.select(*cols)


def stage_flares_from(raw: DataFrame) -> DataFrame:
    staged = stage(raw.withColumn("_class", F.col("classType")), schemas.STAGE_FLR + [("_class", "_class")],
                   schemas.STAGE_FLR_TIMES, "raw_flr")
    names = [dst for _, dst in schemas.STAGE_FLR]
    at = names.index("class_type") + 1
    ordered = names[:at] + ["flare_class", "flare_magnitude"] + names[at:]
    return staged.select(
        *[c for c in names[:at]],
        flare_letter("_class").alias("flare_class"),
        flare_magnitude("_class").alias("flare_magnitude"),
        *[c for c in names[at:]],
    ).select(*ordered)


def stage_cmes_from(raw: DataFrame) -> DataFrame:
    return stage(raw, schemas.STAGE_CME, schemas.STAGE_CME_TIMES, "raw_cme")


def stage_cme_analyses_from(raw: DataFrame) -> DataFrame:
    return stage(raw, schemas.STAGE_CME_ANALYSES, schemas.STAGE_CME_ANALYSES_TIMES, "raw_cme_analyses")


def stage_cme_runs_from(raw: DataFrame) -> DataFrame:
    return stage(raw, schemas.STAGE_CME_RUNS, schemas.STAGE_CME_RUNS_TIMES, "raw_cme_enlil")


def stage_cme_impacts_from(raw: DataFrame) -> DataFrame:
    return stage(raw, schemas.STAGE_CME_IMPACTS, schemas.STAGE_CME_IMPACTS_TIMES, "raw_cme_impacts")


def stage_storms_from(raw: DataFrame) -> DataFrame:
    return stage(raw, schemas.STAGE_GST, schemas.STAGE_GST_TIMES, "raw_gst")


def stage_kp_from(raw: DataFrame) -> DataFrame:
    return stage(raw, schemas.STAGE_KP, schemas.STAGE_KP_TIMES, "raw_gst_kp_index")


# -- registered jobs: staging over the merged raw tables of the landed pulls ------
def stage_flares(spark: SparkSession, base: str) -> DataFrame:
    """Typed, renamed flares with class letter and magnitude."""
    return stage_flares_from(R.merged_flares(landing.read_flare_pulls(spark, base)))


def stage_cmes(spark: SparkSession, base: str) -> DataFrame:
    """Typed, renamed CMEs."""
    return stage_cmes_from(R.merged_cmes(landing.read_cme_pulls(spark, base)))


def stage_cme_analyses(spark: SparkSession, base: str) -> DataFrame:
    """Typed, renamed CME analyses."""
    return stage_cme_analyses_from(R.merged_analyses(landing.read_cme_pulls(spark, base)))


def stage_cme_runs(spark: SparkSession, base: str) -> DataFrame:
    """Typed, renamed model runs."""
    return stage_cme_runs_from(R.merged_runs(landing.read_cme_pulls(spark, base)))


def stage_cme_impacts(spark: SparkSession, base: str) -> DataFrame:
    """Typed, renamed predicted impacts (no key; repeats kept)."""
    return stage_cme_impacts_from(R.merged_impacts(landing.read_cme_pulls(spark, base)))


def stage_storms(spark: SparkSession, base: str) -> DataFrame:
    """Typed, renamed storms."""
    return stage_storms_from(R.merged_storms(landing.read_storm_pulls(spark, base)))


def stage_kp(spark: SparkSession, base: str) -> DataFrame:
    """Typed, renamed Kp readings."""
    return stage_kp_from(R.merged_kp(landing.read_storm_pulls(spark, base)))


STAGING_VIEWS = {
    "stg_flares": ("raw_flr", stage_flares_from),
    "stg_cmes": ("raw_cme", stage_cmes_from),
    "stg_cme_analyses": ("raw_cme_analyses", stage_cme_analyses_from),
    "stg_cme_runs": ("raw_cme_enlil", stage_cme_runs_from),
    "stg_cme_impacts": ("raw_cme_impacts", stage_cme_impacts_from),
    "stg_storms": ("raw_gst", stage_storms_from),
    "stg_kp": ("raw_gst_kp_index", stage_kp_from),
}


def staging_views(raw_tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven staging relations, registered as temporary views by name."""
    views = {}
    for view, (table, build) in STAGING_VIEWS.items():
        df = build(raw_tables[table])
        df.createOrReplaceTempView(view)
        views[view] = df
    return views
