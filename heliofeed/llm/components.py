"""Connected components of an edge table, by star contraction.

Each round hangs every vertex below the smallest vertex it can see, first
among its larger neighbours, then among its smaller ones, until the edges form
one star per component. The edges stay distributed; the driver reads one
checksum a round. A hub's edges are reduced by partial aggregation and joined
with one row, so the join can be split where a hub is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.llm.storage import saved


def components(edges: DataFrame) -> DataFrame:
    """Every vertex of ``edges`` (a, b) with the smallest vertex of its component: (vertex, component)."""
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = saved(edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        edges, before = saved(_small_star(_large_star(edges)).distinct(), "components"), state
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each vertex below its smallest neighbour, or below itself."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each vertex and its smaller neighbours below the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least)
