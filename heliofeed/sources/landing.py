"""Landed tables as Parquet under one base folder, read with fixed schemas.

``base`` is a folder holding ``<table>.parquet`` (a file or a folder of parts).
Fixed schemas bind fields by name; column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heliofeed import schemas
from heliofeed.session import use_utc


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, base: str, name: str, schema) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(schema).parquet(table_path(base, name))


def read_flare_pulls(spark: SparkSession, base: str) -> DataFrame:
    return _read(spark, base, "flare_pulls", schemas.FLARE_PULLS)


def read_cme_pulls(spark: SparkSession, base: str) -> DataFrame:
    return _read(spark, base, "cme_pulls", schemas.CME_PULLS)


def read_storm_pulls(spark: SparkSession, base: str) -> DataFrame:
    return _read(spark, base, "storm_pulls", schemas.STORM_PULLS)


def read_pull_log(spark: SparkSession, base: str) -> DataFrame:
    return _read(spark, base, "pull_log", schemas.PULL_LOG)


def read_live_readings(spark: SparkSession, base: str) -> DataFrame:
    return _read(spark, base, "live_readings", schemas.LIVE_READINGS)


def stream_landed(spark: SparkSession, base: str, name: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a stream of new files.

    The path is a glob that matches ``<name>.parquet`` itself, so it works
    whether the landed table is one file or a folder that receives new part
    files (which each trigger then picks up).
    """
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base.rstrip('/')}/{name}.parque[t]")
