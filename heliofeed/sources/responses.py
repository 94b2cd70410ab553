"""Recorded feed responses as landed pulls.

A response is usable if its status is 200 and its whole body is a JSON array.
Its records land with the response's id as pull id and their place in the
array as payload position, so later responses win in every merge.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from heliofeed.functions.json_arrays import json_array
from heliofeed.session import run_dir, use_utc
from heliofeed.sources.feed_json import RECORD_SCHEMAS
from heliofeed.sources.landing import table_path

log = logging.getLogger(__name__)


def land_responses(spark: SparkSession, base: str, feed: str) -> DataFrame:
    """The records of one feed's usable responses, written once as landed pulls.

    Unusable responses load nothing and are reported.
    """
    use_utc(spark)
    responses = spark.read.parquet(table_path(base, "feed_responses")).where(F.col("feed") == feed)
    records = F.when(F.col("http_status") == 200, json_array("body", RECORD_SCHEMAS[feed]))
    parsed = responses.select(F.col("response_id").alias("pull_id"), F.col("requested_at").alias("pulled_at"),
                              records.alias("records"))
    seen = Observation(f"{feed}_responses")
    unusable = F.col("records").isNull()
    parsed = parsed.observe(seen, F.count_if(unusable).alias("unusable"), F.count(F.lit(1)).alias("total"))
    landed = parsed.select("pull_id", "pulled_at", F.posexplode("records").alias("payload_pos", "record")).select(
        "pull_id", "pulled_at", F.col("payload_pos").cast("long").alias("payload_pos"), "record.*")
    path = run_dir(spark, f"landed_responses_{feed.lower()}")
    landed.write.parquet(path)
    if seen.get["unusable"]:
        log.warning("%s: %d of %d responses are unusable", feed, seen.get["unusable"], seen.get["total"])
    return spark.read.schema(landed.schema).parquet(path)
