"""Nested feed records to flat rows, one level of nesting at a time.

Each landed record keeps its landing columns (``pull_id``, ``payload_pos``),
and every unnested element its 0-based list position, so later merges can
order occurrences exactly. A NULL or empty child list gives no child rows
and keeps the parent. Every level reads only the columns it needs, so nested
column pruning keeps the scans narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed import schemas
from heliofeed.functions import instruments_text

LANDED_KEY = ["pull_id", "payload_pos"]


def distinct_landings(df: DataFrame) -> DataFrame:
    """One row per landed record: rows landed twice share (pull_id, payload_pos)."""
    return df.dropDuplicates(LANDED_KEY)


def flare_rows(pulls: DataFrame) -> DataFrame:
    """Flat flare records with landing columns; NULL instruments becomes JSON null."""
    cols = [instruments_text().alias(c) if c == "instruments" else F.col(c) for c in schemas.FLARE_FIELDS]
    return pulls.select("pull_id", "pulled_at", "payload_pos", *cols)


def cme_rows(pulls: DataFrame) -> DataFrame:
    """CME parent records without their analyses."""
    cols = [instruments_text().alias(c) if c == "instruments" else F.col(c) for c in schemas.CME_PARENT_FIELDS]
    return pulls.select("pull_id", "pulled_at", "payload_pos", *cols)


def storm_rows(pulls: DataFrame) -> DataFrame:
    """Storm parent records without their Kp readings."""
    return pulls.select("pull_id", "pulled_at", "payload_pos", *schemas.STORM_PARENT_FIELDS)


def cme_analysis_elements(pulls: DataFrame) -> DataFrame:
    """One row per cmeAnalyses element: landing key, activityID, analysis_pos, element ``a``."""
    return pulls.select(
        "pull_id", "payload_pos", "activityID",
        F.posexplode("cmeAnalyses").alias("analysis_pos", "a"),
    )


def cme_analysis_rows(pulls: DataFrame) -> DataFrame:
    """Flat analyses: analysis_link is the element's link; carries the CME's activityID."""
    fields = [F.col(f"a.{f}").alias(f) for f in schemas.ANALYSIS_FIELDS[1:]]
    return cme_analysis_elements(pulls).select(
        "pull_id", "payload_pos", "analysis_pos",
        F.col("a.link").alias("analysis_link"), "activityID", *fields,
    )


def cme_run_elements(pulls: DataFrame) -> DataFrame:
    """One row per enlilList element: positions, the analysis link and the run ``r``."""
    return cme_analysis_elements(pulls).select(
        "pull_id", "payload_pos", "activityID", "analysis_pos",
        F.col("a.link").alias("analysis_link"),
        F.posexplode("a.enlilList").alias("run_pos", "r"),
    )


def cme_run_rows(pulls: DataFrame) -> DataFrame:
    """Flat model runs: enlil_link is the run's link; carries its analysis link."""
    fields = [F.col(f"r.{f}").alias(f) for f in schemas.RUN_FIELDS[1:]]
    return cme_run_elements(pulls).select(
        "pull_id", "payload_pos", "analysis_pos", "run_pos",
        F.col("r.link").alias("enlil_link"), "analysis_link", *fields,
    )


def cme_impact_rows(pulls: DataFrame) -> DataFrame:
    """Flat predicted impacts with their run link; repeated impacts all stay."""
    return cme_run_elements(pulls).select(
        "pull_id", "payload_pos", "analysis_pos", "run_pos",
        F.col("r.link").alias("enlil_link"),
        F.posexplode("r.impactList").alias("impact_pos", "i"),
    ).select(
        "pull_id", "payload_pos", "analysis_pos", "run_pos", "impact_pos", "enlil_link",
        *[F.col(f"i.{f}").alias(f) for f in schemas.IMPACT_FIELDS],
    )


def kp_rows(pulls: DataFrame) -> DataFrame:
    """Flat Kp readings keyed ``<gstID>-kp-<0-based position>``."""
    return pulls.select(
        "pull_id", "payload_pos", "gstID",
        F.posexplode("allKpIndex").alias("kp_pos", "k"),
    ).select(
        "pull_id", "payload_pos",
        F.concat(F.col("gstID"), F.lit("-kp-"), F.col("kp_pos").cast("string")).alias("kp_id"),
        "gstID", "k.observedTime", "k.kpIndex", "k.source",
    )
