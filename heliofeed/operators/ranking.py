"""Global 1-based ranks without gathering rows into one partition.

``row_number()`` over an unpartitioned window moves every row into a single
task. Here the rows are range-partitioned and sorted by the full ordering,
the sorted layout is checkpointed to the shared checkpoint folder (so both
passes see the same partitions), and each row's rank is its position in its
partition plus the number of rows in earlier partitions. Only one row per
partition is ever gathered, for the offsets.

The ordering must be total (end with a unique column) for ranks to be
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliofeed.session import ensure_checkpoint_dir


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """``df`` with ``rank_col`` numbering rows from 1 in ``order``."""
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
    tagged = tagged.checkpoint(eager=True)
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = tagged.join(F.broadcast(offsets), "_part")
    rank = (F.col("_before") + (F.col("_mid") - F.col("_first")) + F.lit(1)).cast("bigint")
    return ranked.select(*df.columns, rank.alias(rank_col))
