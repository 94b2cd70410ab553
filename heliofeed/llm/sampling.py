"""Bounded samples of documents for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(ids: DataFrame, most: int, seed: int = 0) -> DataFrame:
    """About ``most`` of the distinct doc_ids, never more; the same on every run."""
    ids = ids.select("doc_id").distinct()
    share = min(1.0, 0.9 * most / max(ids.count(), 1))
    place = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (ids if share == 1.0 else ids.where(place < share)).limit(most)
