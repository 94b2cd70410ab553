"""The latest record of each key, whatever order loads arrive in.

Every row keeps the ordering columns of the occurrence it came from (pull id,
payload position, list positions). Per key the occurrence with the greatest
ordering wins outright: its NULLs overwrite and versionId is not compared. So
loading pulls one by one, all at once, replaying any of them or restarting half
way all give one result.

The merge is an aggregation with a partial (map-side) step, so a hot key is
combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order`` tuple.

    ``values`` defaults to every non-key column (ordering columns included).
    Rows that tie on the ordering must be identical copies.
    """
    keys = list(keys)
    values = [c for c in (values or df.columns) if c not in keys]
    winner = F.max_by(F.struct(*values), F.struct(*order))
    return df.groupBy(*keys).agg(winner.alias("_latest")).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in values]
    )
