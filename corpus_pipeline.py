"""A training corpus from raw documents, in five stages.

Poor text goes, then copies, then near copies; the rest is mixed to the target
weights of its sources and packed into training sequences. Each stage reads
what the one before it wrote. A stage that removes documents decides by
doc_id, so rows that share an id stay or go together, and rows without an id
stay; of rows with the same id and text, exact dedup leaves one. Documents keep
all their columns. An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeed.llm.digest_index import DigestIndex
from heliofeed.llm.mixing import mix_sources
from heliofeed.llm.packing import pack_documents
from heliofeed.llm.quality_rules import judge_quality
from heliofeed.llm.queries import read, tokenizer_path
from heliofeed.llm.similar_sets import near_duplicates
from heliofeed.llm.storage import saved


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the doc_ids in ``rejected``."""
    rejected = saved(rejected.select(F.col("doc_id").alias("rejected_id")), "rejected_documents")
    return docs.join(rejected, docs["doc_id"] == rejected["rejected_id"], "left_anti")


def _once(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each id and text; only rows whose id repeats are shuffled."""
    repeated = docs.groupBy(F.col("doc_id").alias("repeated_id")).agg(F.count("*").alias("n")).where("n > 1")
    repeated = saved(repeated.select("repeated_id"), "repeated_ids")
    same = docs["doc_id"].eqNullSafe(repeated["repeated_id"])
    return docs.join(repeated, same, "left_anti").union(
        docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def reject_poor_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; text labelled as good is the trusted target."""
    trusted = read(spark, folder, "labels").where("quality = 1")
    return _without(docs, judge_quality(docs, trusted).where("not kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each set of equal texts."""
    return _once(_without(docs, DigestIndex(spark).add(docs).where("not kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("doc_id <> component_id"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    taken = mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies"))
    rows = docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("document"))
    return (rows.join(taken, rows["id"].eqNullSafe(taken["taken_id"]))
            .select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in a training sequence."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", reject_poor_text),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the packed sequences."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
