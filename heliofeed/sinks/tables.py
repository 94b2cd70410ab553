"""Keyed tables that are rewritten by partition, and marts that are rebuilt whole.

A keyed table is a folder of files partitioned by a column that follows from
each row. A merge finds the rows that are new or newer than the stored ones and
replaces only the partitions that hold such rows, by Spark's dynamic partition
overwrite. Merging the same rows again writes nothing.

Partitions are first written to ``_pending`` in the table's folder. So a merge
that fails changes nothing, several tables can be replaced once all are ready,
and a partition that was removed but not yet replaced when a job died is
restored before the next merge. A table has one writer at a time.

A table that was never written reads as empty, with its schema.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliofeed.session import ensure_checkpoint_dir

#: Partitions of keys that do not begin with a date.
BUCKETS = 16
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def month_of_key(key: str) -> Column:
    """The month that a key begins with, as event ids do; for other keys one of a few buckets."""
    bucket = F.format_string("bucket-%02d", F.pmod(F.xxhash64(key), F.lit(BUCKETS)))
    return F.when(F.col(key).rlike(r"^\d{4}-\d{2}-"), F.substring(key, 1, 7)).otherwise(bucket)


class KeyedTable:
    """A table with one row per key.

    ``order`` names the columns by which a later row of a key is told; without
    it, any row that differs replaces the stored one. ``partition`` and
    ``value`` are the partition column and what it holds; if ``value`` does not
    follow from the key alone, set ``moves``. ``sort`` orders the rows of each
    partition's files.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], value: Column,
                 order: Sequence[str] = (), partition: str = "part", moves: bool = False,
                 sort: Sequence[Column] = (), file_format: str = "parquet"):
        self.spark, self.path, self.keys, self.value = spark, path.rstrip("/"), list(keys), value
        self.columns, self.order, self.partition, self.moves = schema.names, list(order), partition, moves
        self.schema = T.StructType([*schema.fields, T.StructField(partition, T.StringType())])
        self.sort, self.file_format = list(sort), file_format
        self._emptied: list[str] = []

    # -- reading ------------------------------------------------------------
    def _read(self, path: str, file_format: str) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).format(file_format).load(path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema)

    def rows(self, parts: Sequence[str] | None = None) -> DataFrame:
        """The stored rows with their partition, of some partitions only if ``parts`` names them."""
        stored = self._read(self.path, self.file_format)
        return stored if parts is None else stored.where(self._named().isin(list(parts)))

    def exists(self) -> bool:
        return bool(self.rows().inputFiles())

    def _named(self) -> Column:
        return F.coalesce(self.partition, F.lit(NO_VALUE))

    def parts_of(self, rows: DataFrame) -> list[str]:
        """The partitions of ``rows``; as many as months or buckets."""
        return [part for part, in rows.select(self._named()).distinct().collect()]

    def matching(self, rows: DataFrame) -> DataFrame:
        """The stored rows with the keys of ``rows``, read from their partitions alone."""
        keys = rows.select(*self.keys).distinct()
        parts = None if self.moves else self.parts_of(keys.withColumn(self.partition, self.value))
        return self.rows(parts).join(keys, self.keys, "left_semi").select(*self.columns)

    # -- writing ------------------------------------------------------------
    def create(self) -> None:
        """Make the table exist without rows."""
        if not self.exists():
            self._clear(NO_VALUE)

    def _clear(self, part: str) -> None:
        nothing = self.spark.createDataFrame([], T.StructType([f for f in self.schema if f.name != self.partition]))
        nothing.write.mode("overwrite").format(self.file_format).save(f"{self.path}/{self.partition}={part}")

    def stage(self, rows: DataFrame) -> list[str]:
        """Prepare the merge of ``rows``, one per key; returns the partitions that ``replace`` will rewrite."""
        ensure_checkpoint_dir(self.spark)
        self._restore()
        rows, stored = rows.select(*self.columns).withColumn(self.partition, self.value), self.rows()
        if stored.inputFiles():
            rows = rows.checkpoint()
            known = stored if self.moves else self.rows(self.parts_of(rows))
            version = F.struct(*(self.order or [c for c in self.columns if c not in self.keys]))
            known = known.select(*self.keys, self._named().alias("_place"), version.alias("_stored"))
            newer = version > F.col("_stored") if self.order else ~version.eqNullSafe(F.col("_stored"))
            changed = rows.join(known, self.keys, "left").where(F.col("_place").isNull() | newer).checkpoint()
            touched = changed.select(F.explode(F.array(self._named(), F.coalesce("_place", self._named())))).distinct()
            parts = [part for part, in touched.collect()]
            if not parts:
                return []
            kept = self.rows(parts).join(changed.select(*self.keys), self.keys, "left_anti")
            rows = kept.select(*rows.columns).union(changed.select(*rows.columns))
        rows.hint("rebalance", self.partition).write.mode("overwrite").partitionBy(self.partition).parquet(self._pending)
        written = self._parts_in(self._pending, "parquet")
        self._emptied = [part for part in parts if part not in written] if stored.inputFiles() else []
        return sorted({*written, *self._emptied})

    def replace(self) -> None:
        """Replace the partitions that the last ``stage`` prepared."""
        self.spark.range(1).coalesce(1).write.parquet(self._begun)
        self._put(self._read(self._pending, "parquet"))
        for part in self._emptied:
            self._clear(part)

    def merge(self, rows: DataFrame) -> list[str]:
        """Merge ``rows``, one per key; returns the partitions that were rewritten."""
        parts = self.stage(rows)
        if parts:
            self.replace()
        return parts

    @property
    def _pending(self) -> str:
        return f"{self.path}/_pending"

    @property
    def _begun(self) -> str:
        """Exists once the pending partitions are being put in place."""
        return f"{self._pending}/_begun"

    def _put(self, rows: DataFrame) -> None:
        if self.sort:
            rows = rows.orderBy(self.partition, *self.sort)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(self.partition)
        writer.format(self.file_format).option("ignoreNullFields", "false").save(self.path)

    def _parts_in(self, path: str, file_format: str) -> set[str]:
        """Partitions with files, from their paths."""
        found = (re.search(f"/{self.partition}=([^/]*)/", file) for file in self._read(path, file_format).inputFiles())
        return {unquote(match[1]) for match in found if match}

    def _restore(self) -> None:
        lost = self._parts_in(self._pending, "parquet") - self._parts_in(self.path, self.file_format)
        if lost and self._read(self._begun, "parquet").inputFiles():
            self._put(self._read(self._pending, "parquet").where(self._named().isin(list(lost))))


class TableStore:
    """Tables under one shared root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keyed(self, name: str, schema: T.StructType, key: str, order: Sequence[str] = ()) -> KeyedTable:
        """A keyed table, partitioned by the month that its keys begin with."""
        return KeyedTable(self.spark, self.path(name), schema, [key], month_of_key(key), order)

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Rebuild ``name`` in full, replacing the previous build; return the stored rows."""
        path = self.path(name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
