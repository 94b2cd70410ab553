"""Bad records: missing keys and bad feed times are found, and stop a load."""

import pytest
from pyspark.sql import functions as F

from heliofeed import schemas
from heliofeed.plans import raw
from heliofeed.sinks import TableStore


def land(spark, data_dir, tmp_path, edit):
    """Copy the smallest landed tables, letting ``edit`` change the CME and flare tables."""
    base = f"{data_dir}/sf0.001"
    target = str(tmp_path / "landing")
    for name, schema in [("flare_pulls", schemas.FLARE_PULLS), ("cme_pulls", schemas.CME_PULLS),
                         ("storm_pulls", schemas.STORM_PULLS)]:
        df = spark.read.schema(schema).parquet(f"{base}/{name}.parquet")
        edit(name, df).write.parquet(f"{target}/{name}.parquet")
    return target


def break_records(name, df):
    # Made up for the test: one CME loses its first analysis link, one flare gets an impossible time.
    if name == "cme_pulls":
        first = df.where(F.size("cmeAnalyses") > 0).agg(F.min(F.struct("pull_id", "payload_pos")).alias("m")).first()["m"]
        hit = (F.col("pull_id") == first["pull_id"]) & (F.col("payload_pos") == first["payload_pos"])
        analyses = F.transform("cmeAnalyses", lambda a, i: F.when(i == 0, a.withField("link", F.lit(None).cast("string")))
                               .otherwise(a))
        return df.withColumn("cmeAnalyses", F.when(hit, analyses).otherwise(F.col("cmeAnalyses")))
    if name == "flare_pulls":
        first = df.agg(F.min("pull_id")).first()[0]
        return df.withColumn("endTime", F.when(F.col("pull_id") == first, F.lit("2026-02-30T01:00Z"))
                             .otherwise(F.col("endTime")))
    return df


def test_missing_key_and_bad_time_are_listed(spark, data_dir, tmp_path):
    base = land(spark, data_dir, tmp_path, break_records)
    keyless = raw.keyless_records(spark, base).collect()
    assert [(r["entity"], r["path"]) for r in keyless] == [("analysis", "cmeAnalyses[0]")]
    assert keyless[0]["parent_key"] is not None
    bad = raw.feed_time_validation(spark, base, quarantine=str(tmp_path / "q")).collect()
    assert bad and {(r["feed"], r["field"], r["value"]) for r in bad} == {("FLR", "endTime", "2026-02-30T01:00Z")}


def test_load_fails_on_missing_key_and_commits_nothing(spark, data_dir, tmp_path):
    base = land(spark, data_dir, tmp_path, break_records)
    warehouse = str(tmp_path / "w")
    with pytest.raises(Exception, match="without analysis_link"):
        raw.load_cme_feed(spark, base, warehouse=warehouse)
    store = TableStore(spark, warehouse)
    assert not any(raw.raw_table(store, name).exists() for name in raw.RAW_TABLES)


def test_transform_exposes_staging_views_and_fails_on_bad_time(spark, data_dir, tmp_path):
    from heliofeed.plans import marts

    base = f"{data_dir}/sf0.001"
    counts = {r["relation"]: r["row_count"] for r in marts.transform_models(spark, base).collect()}
    assert spark.sql("SELECT count(*) AS n FROM stg_flares").first()["n"] == counts["stg_flares"]
    assert spark.sql("SELECT count(*) AS n FROM stg_kp").first()["n"] == counts["stg_kp"]
    assert counts["space_weather_timeline"] == counts["stg_flares"] + counts["stg_cmes"] + counts["stg_storms"]
    def break_newest_time(name, df):
        # Made up for the test: the newest pull sends an impossible end time, so the merged record holds it.
        if name != "flare_pulls":
            return df
        newest = df.agg(F.max("pull_id")).first()[0]
        return df.withColumn("endTime", F.when(F.col("pull_id") == newest, F.lit("2026-02-30T01:00Z"))
                             .otherwise(F.col("endTime")))

    broken = land(spark, data_dir, tmp_path, break_newest_time)
    with pytest.raises(Exception, match="invalid feed time"):
        marts.transform_models(spark, broken).collect()
