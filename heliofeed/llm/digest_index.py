"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, with one row per distinct
text ever added. A new batch is reduced to its distinct digests, anti-joined
with the index bucket by bucket, and the digests that remain are appended.
The index itself is never shuffled or rewritten.

Two texts are equal if they are identical without white space (space and the
controls tab to carriage return). Of the equal texts in a batch, the longest
original stays, then the one with the smallest id; a text that an earlier
batch added is never replaced.

Defined results: a null text counts as empty, and empty texts equal each
other; adding a batch again changes nothing and returns the same rows;
repeated rows of one id all point to the same kept document; a row without an
id stays only if no equal text has one; an empty batch gives an empty result;
further columns are ignored.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeed.llm.storage import saved
from heliofeed.session import run_dir

WHITE_SPACE = " \t\n\x0b\f\r"
_COLUMNS = "digest BINARY, keep_id BIGINT, n_chars BIGINT"


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, the text's length, and the SHA-256 of the text without white space."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long"), F.char_length(text).cast("long").alias("n_chars"),
        F.unhex(F.sha2(F.translate(text, WHITE_SPACE, ""), 256)).alias("digest"))


class DigestIndex:
    """The index stored at ``path``; a new folder under the shared one by default."""

    def __init__(self, spark: SparkSession, path: str | None = None, buckets: int | None = None):
        self.spark, self.path = spark, path or run_dir(spark, "digest_index")
        self.table = f"digest_index_{hashlib.md5(self.path.encode()).hexdigest()}"
        buckets = self._buckets(buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({_COLUMNS}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{self.path}'")

    def _buckets(self, wanted: int) -> int:
        """The number of buckets that the index was made with; it is kept beside its files.

        A catalog that does not know the table must not read them with another one.
        """
        path = f"{self.path}/_buckets"
        try:
            return self.spark.read.schema("buckets int").parquet(path).first()[0]
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
        self.spark.createDataFrame([(wanted,)], "buckets int").coalesce(1).write.parquet(path)
        return wanted

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Enter the new texts of ``docs``; return every row with the document that stands for its text.

        Columns: doc_id, keep_id, group_size (equal texts in this batch), kept,
        text_sha256.
        """
        texts = saved(text_digests(docs), "text_digests")
        best = F.max_by("doc_id", F.struct(F.col("doc_id").isNotNull(), "n_chars", -F.col("doc_id")))
        groups = texts.groupBy("digest").agg(best.alias("keep_id"), F.max("n_chars").alias("n_chars"),
                                             F.count("*").alias("group_size"))
        groups = saved(groups, "text_groups")
        new = groups.join(self.entries().hint("merge"), "digest", "left_anti").select("digest", "keep_id", "n_chars")
        new.repartition("digest").write.insertInto(self.table)
        stays = groups.select("digest", "group_size").join(self.entries().select("digest", "keep_id"), "digest")
        return texts.join(stays, "digest").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))
