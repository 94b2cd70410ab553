"""The raw layer: landed pulls merged into seven keyed raw tables.

The ``merged_*`` builders turn landed rows into raw-table rows with their
ordering columns (``_pull_id``, ``_payload_pos`` and list positions). They
are the single definition of "the merged record" that every report below
uses, and the loads merge them into keyed tables (``heliofeed.sinks``).
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeed import schemas
from heliofeed.operators import normalize as N
from heliofeed.operators.merge import latest_per_key
from heliofeed.operators.ranking import global_rank
from heliofeed.operators.validate import require_key
from heliofeed.session import run_dir
from heliofeed.sinks import KeyedTable, TableStore
from heliofeed.sources import landing

log = logging.getLogger(__name__)


def _order() -> list:
    return [F.col("pull_id").alias("_pull_id"), F.col("payload_pos").alias("_payload_pos")]


# -- occurrences: one row per appearance of a key in a landed record ----------
def flare_occurrences(pulls: DataFrame, checked: bool = False) -> DataFrame:
    rows = N.flare_rows(pulls)
    if checked:
        rows = require_key(rows, "flrID", "flare")
    return rows.select(*schemas.RAW_FLR, *_order())


def cme_occurrences(pulls: DataFrame, checked: bool = False) -> DataFrame:
    rows = N.cme_rows(pulls)
    if checked:
        rows = require_key(rows, "activityID", "CME")
    return rows.select(*schemas.RAW_CME, *_order())


def analysis_occurrences(pulls: DataFrame, checked: bool = False) -> DataFrame:
    rows = N.cme_analysis_rows(pulls)
    if checked:
        rows = require_key(rows, "analysis_link", "CME analysis")
    return rows.select(*schemas.RAW_CME_ANALYSES, *_order(), F.col("analysis_pos").alias("_analysis_pos"))


def run_occurrences(pulls: DataFrame, checked: bool = False) -> DataFrame:
    rows = N.cme_run_rows(pulls)
    if checked:
        rows = require_key(rows, "enlil_link", "model run")
    return rows.select(*schemas.RAW_CME_ENLIL, *_order(),
                       F.col("analysis_pos").alias("_analysis_pos"), F.col("run_pos").alias("_run_pos"))


def impact_occurrences(pulls: DataFrame) -> DataFrame:
    """The impact list of each model run that arrives with one, whole; empty lists say nothing new."""
    runs = N.cme_run_elements(pulls).where(F.size("r.impactList") > 0)
    return runs.select(F.col("r.link").alias("enlil_link"), F.col("r.impactList").alias("impacts"), *_order(),
                       F.col("analysis_pos").alias("_analysis_pos"), F.col("run_pos").alias("_run_pos"))


def impact_rows(runs: DataFrame) -> DataFrame:
    """One row per impact of each run, with its place in the list; repeated impacts all stay."""
    order = [c for c in runs.columns if c.startswith("_")]
    impacts = runs.select("enlil_link", *order, F.posexplode("impacts").alias("impact_pos", "i"))
    return impacts.select("enlil_link", *[F.col(f"i.{f}").alias(f) for f in schemas.IMPACT_FIELDS], "impact_pos", *order)


def storm_occurrences(pulls: DataFrame, checked: bool = False) -> DataFrame:
    rows = N.storm_rows(pulls)
    if checked:
        rows = require_key(rows, "gstID", "storm")
    return rows.select(*schemas.RAW_GST, *_order())


def kp_occurrences(pulls: DataFrame) -> DataFrame:
    return N.kp_rows(pulls).select(*schemas.RAW_GST_KP, *_order())


# -- merged raw tables ----------------------------------------------------------
def _merge(occurrences: DataFrame, key: str, order: list[str], columns) -> DataFrame:
    """Latest occurrence per key; ``columns`` limits the carried values (and the scan)."""
    if columns is not None:
        occurrences = occurrences.select(key, *[c for c in columns if c != key], *order)
    return latest_per_key(occurrences, [key], order)


def merged_flares(pulls: DataFrame, columns=None) -> DataFrame:
    return _merge(flare_occurrences(pulls), "flrID", schemas.FEED_ORDER, columns)


def merged_cmes(pulls: DataFrame, columns=None) -> DataFrame:
    return _merge(cme_occurrences(pulls), "activityID", schemas.FEED_ORDER, columns)


def merged_analyses(pulls: DataFrame, columns=None) -> DataFrame:
    return _merge(analysis_occurrences(pulls), "analysis_link", schemas.ANALYSIS_ORDER, columns)


def merged_runs(pulls: DataFrame, columns=None) -> DataFrame:
    return _merge(run_occurrences(pulls), "enlil_link", schemas.RUN_ORDER, columns)


def merged_impacts(pulls: DataFrame) -> DataFrame:
    """Each run's impacts from its newest occurrence with a non-empty list."""
    return impact_rows(latest_per_key(impact_occurrences(pulls), ["enlil_link"], schemas.RUN_ORDER))


def merged_storms(pulls: DataFrame, columns=None) -> DataFrame:
    return _merge(storm_occurrences(pulls), "gstID", schemas.FEED_ORDER, columns)


def merged_kp(pulls: DataFrame, columns=None) -> DataFrame:
    return _merge(kp_occurrences(pulls), "kp_id", schemas.FEED_ORDER, columns)


# -- stored raw tables -------------------------------------------------------------
RAW_TABLES = {
    # table name: (key column, ordering columns of its occurrences)
    "raw_flr": ("flrID", schemas.FEED_ORDER),
    "raw_cme": ("activityID", schemas.FEED_ORDER),
    "raw_cme_analyses": ("analysis_link", schemas.ANALYSIS_ORDER),
    "raw_cme_enlil": ("enlil_link", schemas.RUN_ORDER),
    "raw_cme_impacts": ("enlil_link", schemas.RUN_ORDER),
    "raw_gst": ("gstID", schemas.FEED_ORDER),
    "raw_gst_kp_index": ("kp_id", schemas.FEED_ORDER),
}


def feed_batches(flares: DataFrame | None = None, cmes: DataFrame | None = None,
                 storms: DataFrame | None = None) -> dict[str, DataFrame]:
    """Checked occurrence rows per raw table for whichever feeds are given."""
    out: dict[str, DataFrame] = {}
    if flares is not None:
        out["raw_flr"] = flare_occurrences(flares, checked=True)
    if cmes is not None:
        out["raw_cme"] = cme_occurrences(cmes, checked=True)
        out["raw_cme_analyses"] = analysis_occurrences(cmes, checked=True)
        out["raw_cme_enlil"] = run_occurrences(cmes, checked=True)
        out["raw_cme_impacts"] = impact_occurrences(cmes)
    if storms is not None:
        out["raw_gst"] = storm_occurrences(storms, checked=True)
        out["raw_gst_kp_index"] = kp_occurrences(storms)
    return out


def raw_table(store: TableStore, name: str) -> KeyedTable:
    """A stored raw table. The impact table has one row per model run, with its impacts as a list."""
    nothing = [store.spark.createDataFrame([], schema) for schema in (schemas.FLARE_PULLS, schemas.CME_PULLS, schemas.STORM_PULLS)]
    key, order = RAW_TABLES[name]
    return store.keyed(name, feed_batches(*nothing)[name].schema, key, order)


def stored_rows(store: TableStore, name: str) -> DataFrame:
    """The rows of a stored raw table, one per impact for the impacts."""
    table = raw_table(store, name)
    rows = table.rows().drop(table.partition)
    return impact_rows(rows) if name == "raw_cme_impacts" else rows


def merge_into_store(store: TableStore, batches: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Merge each batch into its raw table; returns the rows of the tables.

    The tables are independent, so their jobs are submitted together from
    separate threads and share the cluster. No table changes before the new
    partitions of all are written, so a record without its key stops the load
    as a whole.
    """
    def stage(name: str) -> tuple[KeyedTable, list[str]]:
        table, (key, order) = raw_table(store, name), RAW_TABLES[name]
        return table, table.stage(latest_per_key(batches[name], [key], order))

    with ThreadPoolExecutor(max_workers=max(1, len(batches))) as pool:
        staged = dict(zip(batches, pool.map(stage, batches)))
        list(pool.map(KeyedTable.replace, [table for table, parts in staged.values() if parts]))
    for name, (_, parts) in staged.items():
        log.info("table %s: %d partitions rewritten", name, len(parts))
    return {name: stored_rows(store, name) for name in batches}


def public(raw: DataFrame) -> DataFrame:
    """A stored raw table without its ordering columns."""
    return raw.select(*[c for c in raw.columns if not c.startswith("_")])


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Total rows per written table, in one job."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _store(spark: SparkSession, job: str, warehouse: str | None) -> TableStore:
    """The given warehouse, or a new one for this run."""
    return TableStore(spark, warehouse or run_dir(spark, job))


# -- registered jobs: loads ---------------------------------------------------------
def load_flare_feed(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Load every landed flare pull into the raw flare table by idempotent upsert.

    Later (pull_id, payload_pos) wins, NULLs included; keys are never deleted;
    a record without flrID fails the load before anything is committed.
    Returns the stored raw flare table.
    """
    store = _store(spark, "load_flare_feed", warehouse)
    written = merge_into_store(store, feed_batches(flares=landing.read_flare_pulls(spark, base)))
    log.info("table raw_flr: %d rows", written["raw_flr"].count())
    return public(written["raw_flr"])


def load_cme_feed(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Load landed CME pulls into the CME, analysis, run and impact raw tables.

    Returns the total row count of each written table.
    """
    store = _store(spark, "load_cme_feed", warehouse)
    written = merge_into_store(store, feed_batches(cmes=landing.read_cme_pulls(spark, base)))
    return table_counts(written)


def load_storm_feed(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Load landed storm pulls into the storm and Kp-reading raw tables; returns counts."""
    store = _store(spark, "load_storm_feed", warehouse)
    written = merge_into_store(store, feed_batches(storms=landing.read_storm_pulls(spark, base)))
    return table_counts(written)


def _load_one(spark: SparkSession, base: str, warehouse: str | None, job: str,
              name: str, reader, feed_arg: str) -> DataFrame:
    store = _store(spark, job, warehouse)
    batches = feed_batches(**{feed_arg: reader(spark, base)})
    written = merge_into_store(store, {name: batches[name]})
    return written[name]


def raw_cme_upsert(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Upsert landed CME parent records into the raw CME table by activityID."""
    return public(_load_one(spark, base, warehouse, "raw_cme_upsert", "raw_cme",
                            landing.read_cme_pulls, "cmes"))


def raw_cme_analyses_upsert(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Upsert every CME analysis ever received into the raw analysis table by link."""
    return public(_load_one(spark, base, warehouse, "raw_cme_analyses_upsert", "raw_cme_analyses",
                            landing.read_cme_pulls, "cmes"))


def raw_cme_runs_upsert(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Upsert every model run ever received into the raw run table by link."""
    return public(_load_one(spark, base, warehouse, "raw_cme_runs_upsert", "raw_cme_enlil",
                            landing.read_cme_pulls, "cmes"))


def raw_cme_impacts_replace(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Keep each run's predicted impacts as last sent with a non-empty list."""
    stored = _load_one(spark, base, warehouse, "raw_cme_impacts_replace", "raw_cme_impacts",
                       landing.read_cme_pulls, "cmes")
    return stored.select(*schemas.RAW_CME_IMPACTS, "impact_pos")


def raw_storms_upsert(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Upsert landed storm parent records into the raw storm table by gstID."""
    return public(_load_one(spark, base, warehouse, "raw_storms_upsert", "raw_gst",
                            landing.read_storm_pulls, "storms"))


def raw_kp_upsert(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Upsert every Kp reading ever received into the raw Kp table by kp_id."""
    return public(_load_one(spark, base, warehouse, "raw_kp_upsert", "raw_gst_kp_index",
                            landing.read_storm_pulls, "storms"))


# -- registered jobs: replay and audit ------------------------------------------------
def raw_flares_as_of(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """The raw flare table as it stood after the last pull taken at or before ``as_of``.

    ``as_of`` is a UTC instant (datetime or ISO text); by default the newest
    landed pull, which gives the current table.
    """
    pulls = landing.read_flare_pulls(spark, base)
    limit = F.lit(as_of).cast("timestamp") if as_of is not None else \
        pulls.agg(F.max("pulled_at")).scalar()
    return public(merged_flares(pulls.where(F.col("pulled_at") <= limit)))


def load_change_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per flare pull: keys the upsert inserts, changes and leaves unchanged.

    Each pull's keys (latest payload position per key within the pull) are
    compared with the same key's record in the nearest earlier pull that
    carried it, which is what the stored table held before the load. Rows
    are ranked globally by (flrID, pull_id) and each is joined to the row
    ranked just before it: the join key is unique, so a key carried by a
    great many pulls is never gathered into one task.
    """
    pulls = landing.read_flare_pulls(spark, base)
    per_pull = latest_per_key(N.flare_rows(pulls).drop("pulled_at"), ["pull_id", "flrID"], ["payload_pos"])
    fields = [c for c in schemas.FLARE_FIELDS if c != "flrID"]
    rows = per_pull.select("pull_id", "flrID", F.struct(*fields).alias("rec"))
    ranked = global_rank(rows, [F.col("flrID").asc(), F.col("pull_id").asc()], "pos")
    previous = ranked.select((F.col("pos") + 1).alias("pos"), F.col("flrID").alias("prev_key"),
                             F.col("rec").alias("prev"))
    compared = ranked.join(previous, "pos", "left")
    status = (F.when(F.col("prev_key").isNull() | (F.col("prev_key") != F.col("flrID")), "inserted")
              .when(F.col("rec").eqNullSafe(F.col("prev")), "unchanged")
              .otherwise("updated"))
    return compared.groupBy("pull_id").agg(
        F.count_if(status == "inserted").alias("inserted"),
        F.count_if(status == "updated").alias("updated"),
        F.count_if(status == "unchanged").alias("unchanged"),
    )


def impact_batch_parents(spark: SparkSession, base: str) -> DataFrame:
    """Per CME pull, the model runs that arrive with at least one impact."""
    runs = N.cme_run_elements(landing.read_cme_pulls(spark, base))
    return runs.where(F.size("r.impactList") > 0).select(
        "pull_id", F.col("r.link").alias("enlil_link")).distinct()


# -- registered jobs: one row per landed record ---------------------------------------
def flare_record_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every landed flare record as one flat row with feed field names."""
    rows = N.flare_rows(landing.read_flare_pulls(spark, base)).drop("pulled_at")
    return N.distinct_landings(rows)


def cme_record_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every landed CME record as one flat parent row."""
    rows = N.cme_rows(landing.read_cme_pulls(spark, base)).drop("pulled_at")
    return N.distinct_landings(rows)


def storm_record_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every landed storm record as one flat parent row."""
    rows = N.storm_rows(landing.read_storm_pulls(spark, base)).drop("pulled_at")
    return N.distinct_landings(rows)


def cme_analysis_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every analysis of every landed CME record, with its CME id and list position."""
    rows = N.cme_analysis_rows(landing.read_cme_pulls(spark, base))
    return rows.dropDuplicates(["pull_id", "payload_pos", "analysis_pos"])


def cme_run_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every model run of every analysis of every landed CME record."""
    rows = N.cme_run_rows(landing.read_cme_pulls(spark, base))
    return rows.dropDuplicates(["pull_id", "payload_pos", "analysis_pos", "run_pos"])


def cme_impact_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every predicted impact of every model run of every landed CME record."""
    rows = N.cme_impact_rows(landing.read_cme_pulls(spark, base))
    return rows.dropDuplicates(["pull_id", "payload_pos", "analysis_pos", "run_pos", "impact_pos"])


def kp_reading_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every Kp reading of every landed storm record, keyed by storm id and position."""
    rows = N.kp_rows(landing.read_storm_pulls(spark, base))
    return rows.dropDuplicates(["pull_id", "payload_pos", "kp_id"])


def payload_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Event keys sent at two or more payload positions inside one pull."""
    def dups(df: DataFrame, key: str, tag: str) -> DataFrame:
        return df.groupBy("pull_id", F.col(key).alias("event_id")).agg(
            F.count_distinct("payload_pos").alias("n_positions"),
            F.max("payload_pos").alias("kept_pos"),
        ).where(F.col("n_positions") >= 2).select(
            "pull_id", "event_id", F.lit(tag).alias("event_type"), "n_positions", "kept_pos")

    return (dups(landing.read_flare_pulls(spark, base), "flrID", "FLR")
            .unionByName(dups(landing.read_cme_pulls(spark, base), "activityID", "CME"))
            .unionByName(dups(landing.read_storm_pulls(spark, base), "gstID", "GST")))


def keyless_records(spark: SparkSession, base: str) -> DataFrame:
    """Landed records or nested elements whose key is missing."""
    from heliofeed.operators.validate import missing_keys
    return missing_keys(landing.read_flare_pulls(spark, base), landing.read_cme_pulls(spark, base),
                        landing.read_storm_pulls(spark, base)).select(
        "entity", "pull_id", "payload_pos", "path", "parent_key")


def feed_time_validation(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Every feed time value that is not a real minute-precision UTC time.

    The values are written to ``<quarantine>/values`` and the whole landed
    records that hold them to ``<quarantine>/<feed>`` (a new folder by
    default), apart from the loads.
    """
    from heliofeed.operators.validate import invalid_feed_times
    feeds = {"FLR": landing.read_flare_pulls(spark, base), "CME": landing.read_cme_pulls(spark, base),
             "GST": landing.read_storm_pulls(spark, base)}
    bad = invalid_feed_times(*feeds.values())
    target = quarantine or run_dir(spark, "feed_time_quarantine")
    bad.write.mode("overwrite").parquet(f"{target}/values")
    values = spark.read.schema(bad.schema).parquet(f"{target}/values")
    for feed, pulls in feeds.items():
        records = values.where(F.col("feed") == feed).select("pull_id", "payload_pos")
        pulls.join(records, ["pull_id", "payload_pos"], "left_semi").write.mode("overwrite").parquet(f"{target}/{feed}")
    return values

