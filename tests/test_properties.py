"""Properties: idempotent export, surviving history, partition independence, chunked loads."""

from builders import land
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from heliofeed import schemas
from heliofeed.operators.merge import latest_per_key
from heliofeed.plans import exports, marts, raw
from heliofeed.sinks import TableStore


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_export_again_from_published_archive_changes_nothing(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    first = rows(exports.export_timeline_archive(spark, base, out=str(tmp_path / "a")))
    # Use the published archive as the next run's old archive.
    again_base = str(tmp_path / "again")
    for name in ("flare_pulls", "cme_pulls", "storm_pulls"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{again_base}/{name}.parquet")
    published = spark.read.text(str(tmp_path / "a" / "timeline"))
    published.select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")) \
        .write.parquet(f"{again_base}/archive_lines.parquet")
    assert rows(exports.export_timeline_archive(spark, again_base, out=str(tmp_path / "b"))) == first


def test_history_survives_an_empty_warehouse(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    old = rows(exports.archive_current_rows(spark, base).select("event_id"))
    empty = land(spark, str(tmp_path / "empty"), skip=("archive_lines",))
    spark.read.parquet(f"{base}/archive_lines.parquet").write.parquet(f"{empty}/archive_lines.parquet")
    published = exports.export_timeline_archive(spark, empty, out=str(tmp_path / "o"))
    assert rows(published.select("event_id")) == old


def test_child_rows_equal_summed_list_lengths(spark, data_dir):
    base = f"{data_dir}/odd"
    pulls = spark.read.schema(schemas.CME_PULLS).parquet(f"{base}/cme_pulls.parquet").dropDuplicates(
        ["pull_id", "payload_pos"])
    lengths = F.greatest(F.coalesce(F.size("cmeAnalyses"), F.lit(0)), F.lit(0))
    expected = pulls.agg(F.sum(lengths)).first()[0]
    assert raw.cme_analysis_rows(spark, base).count() == expected


def test_results_do_not_depend_on_shuffle_partitions(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for n in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append((rows(marts.event_timeline(spark, base)), rows(raw.load_flare_feed(spark, base))))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


ROW = "k string, v long, _pull_id bigint, _payload_pos bigint"
occurrence = st.tuples(st.sampled_from("abcdef"), st.integers(0, 9), st.integers(0, 5), st.integers(0, 3))


@settings(max_examples=8, deadline=None)
@given(st.lists(occurrence, min_size=1, max_size=25), st.integers(1, 4))
def test_chunked_loads_equal_one_load(spark, tmp_path_factory, occurrences, chunks):
    # Copies of one (key, pull, position) must be identical, as landed copies are.
    unique = {(k, p, q): (k, v, p, q) for k, v, p, q in occurrences}
    data = list(unique.values())
    order = ["_pull_id", "_payload_pos"]
    one = rows(latest_per_key(spark.createDataFrame(data, ROW), ["k"], order))
    table = TableStore(spark, str(tmp_path_factory.mktemp("w"))).keyed("t", spark.createDataFrame([], ROW).schema, "k", order)
    for i in range(chunks):
        table.merge(latest_per_key(spark.createDataFrame(data[i::chunks], ROW), ["k"], order))
    assert rows(table.rows().drop(table.partition)) == one
