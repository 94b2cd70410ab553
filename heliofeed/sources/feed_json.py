"""Feed responses saved as files: each file one JSON array of nested records.

Read with the feed's fixed schema (fields bind by name; unknown fields are
ignored) and in fail-fast mode, so a malformed response stops the load
instead of turning into an all-NULL row. ``payload_pos`` is each record's
position in its file, and ``source_file`` names the file, so records of one
response keep their order for the merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliofeed import schemas
from heliofeed.session import use_utc

RECORD_SCHEMAS = {
    "FLR": T.StructType([f for f in schemas.FLARE_PULLS.fields if f.name not in schemas.LANDING_COLUMNS]),
    "CME": T.StructType([f for f in schemas.CME_PULLS.fields if f.name not in schemas.LANDING_COLUMNS]),
    "GST": T.StructType([f for f in schemas.STORM_PULLS.fields if f.name not in schemas.LANDING_COLUMNS]),
}


def read_feed_responses(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Records of every response file under ``path`` (a file, folder or glob).

    Each file is parsed whole, so one task reads one file; many files give
    the parallelism.
    """
    use_utc(spark)
    array_schema = T.ArrayType(RECORD_SCHEMAS[feed])
    text = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("source_file"), F.col("value"))
    parsed = text.select("source_file", F.from_json("value", array_schema, {"mode": "FAILFAST"}).alias("records"))
    return parsed.select("source_file", F.posexplode("records").alias("payload_pos", "r")).select(
        "source_file", F.col("payload_pos").cast("bigint").alias("payload_pos"), "r.*")
