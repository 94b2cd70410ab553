"""Tolerant reading of the published event archive.

The archive is text with one JSON object per line. A line counts only when
its whole text parses as a JSON object; truncated text, the bare ``null``,
arrays and other values are skipped and counted. Fields bind by exact,
case-sensitive name, the last of a repeated name; a missing field or JSON null
gives NULL and unknown fields are ignored. Text values are kept exactly as written.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeed import schemas
from heliofeed.functions.json_fields import is_object, whole_json
from heliofeed.sources.landing import table_path
from heliofeed.session import use_utc

log = logging.getLogger(__name__)


def event_fields(item: str) -> list[Column]:
    """The archive's fields of a parsed JSON object."""
    return [F.try_variant_get(item, f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in schemas.ARCHIVE.fields]


def archive_rows(lines: DataFrame) -> DataFrame:
    """Parse ``(line_no, line)`` rows into typed archive rows; non-objects are dropped.

    Output: line_no, event_id, event_type, event_time, description, severity_score.
    """
    parsed = lines.select("line_no", whole_json(F.col("line")).alias("v"))
    return parsed.where(is_object(F.col("v"))).select("line_no", *event_fields("v"))


def skipped_line_count(lines: DataFrame) -> DataFrame:
    """One row with the number of lines that are not JSON objects."""
    return lines.agg(F.count_if(~is_object(whole_json(F.col("line")))).alias("skipped"))


@dataclass
class ArchiveRead:
    """Archive rows plus the line table they came from."""

    lines: DataFrame
    rows: DataFrame

    def warn_skipped(self) -> int:
        """Count the skipped lines (one pass over the line text) and log a warning."""
        skipped = self.lines.transform(skipped_line_count).first()["skipped"]
        if skipped:
            log.warning("archive: skipped %d lines that are not JSON objects", skipped)
        return int(skipped)


def _empty_lines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.ARCHIVE_LINES)


def _only_missing(error: AnalysisException, path: str) -> None:
    """Go on for a missing archive alone; any other failure would lose the history that it holds."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error
    log.warning("archive: %s not found, starting from an empty archive", path)


def read_archive_lines(spark: SparkSession, base: str) -> ArchiveRead:
    """The archive as landed in ``<base>/archive_lines.parquet``; missing reads as empty."""
    use_utc(spark)
    try:
        lines = spark.read.schema(schemas.ARCHIVE_LINES).parquet(table_path(base, "archive_lines"))
    except AnalysisException as error:
        _only_missing(error, table_path(base, "archive_lines"))
        lines = _empty_lines(spark)
    return ArchiveRead(lines, archive_rows(lines))


def read_json_lines_archive(spark: SparkSession, path: str) -> ArchiveRead:
    """A published JSON Lines archive folder; a missing folder reads as empty.

    Line numbers follow file and line order, so a later line wins a repeated id.
    """
    use_utc(spark)
    try:
        text = spark.read.text(path)
    except AnalysisException as error:
        _only_missing(error, path)
        return ArchiveRead(_empty_lines(spark), archive_rows(_empty_lines(spark)))
    lines = text.select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))
    return ArchiveRead(lines, archive_rows(lines))


def read_json_array_archive(spark: SparkSession, path: str) -> ArchiveRead:
    """An archive published as one JSON array file; missing, invalid or non-array input is empty.

    Positions in the array become line numbers, so a later element wins a
    repeated id. The file is parsed whole by one task.
    """
    use_utc(spark)
    try:
        text = spark.read.text(path, wholetext=True)
    except AnalysisException as error:
        _only_missing(error, path)
        return ArchiveRead(_empty_lines(spark), archive_rows(_empty_lines(spark)))
    parsed = text.select(whole_json(F.col("value")).alias("v"))
    is_array = F.coalesce(F.schema_of_variant("v").startswith("ARRAY"), F.lit(False))
    elements = parsed.where(is_array).select(
        F.posexplode(F.try_variant_get("v", "$", "array<variant>")).alias("line_no", "e"))
    lines = elements.select(F.col("line_no").cast("bigint").alias("line_no"), F.to_json("e").alias("line"))
    return ArchiveRead(lines, archive_rows(lines))
