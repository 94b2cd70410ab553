"""Mixing of sources to target weights by pivotal dependent rounding.

A source that should make up ``target`` words out of ``source_size`` is taken
``target / source_size`` times. Every document gets the whole part of that
factor as copies, and the fractional part as the probability of one more. Two
documents of a source meet: words of expected mass move from one to the other,
in a random direction that leaves both probabilities right on average, until
one of them is certain to be taken or left out. So the expected size of the
source never changes, and at most one document per source stays undecided.

The pairing is a reduction tree: leaves of documents settle on their own, and
their undecided documents, one per source, meet in groups further up. Higher
levels divide the sources among the groups, so no task grows with the number
of sources times leaves. Randomness comes from hashes of the document ids, so
a rerun gives the same mix on any cluster.

Defined results: a null or empty text has size 0 and is taken 0 times, also
where a source has no other texts; a null source is a source of its own,
ordered last; an empty table gives an empty mix; further columns are ignored. Document ids are unique: repeated rows of an
id are decided one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliofeed.llm.storage import saved
from heliofeed.operators.ranking import global_rank

#: A source counts at most this many times.
MOST_COPIES = 3
#: Documents that are settled together on one leaf of the tree.
LEAF_DOCUMENTS = 8192
#: A document of more than this many times the mean size is paired with all smaller ones.
LARGE = 8
#: Groups that meet in one group of the next level of the tree.
FANIN = 16

WORD = r"[^\x20\x09-\x0D]+"
_DECIDED = "doc_id long, source string, size long, copies long, chance double, leaf long"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """``sources`` with weights that repeat ``cycle`` over the sources by code point, null last."""
    ranked = global_rank(sources, [F.col("source").isNull(), F.col("source")], "place")
    weights = F.array(*(F.lit(float(w)) for w in cycle))
    return ranked.withColumn("weight", F.get(weights, ((F.col("place") - 1) % len(cycle)).cast("int"))).drop("place")


def fill_targets(sources: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """Share all words by weight; a source stops at ``most`` times its size and the others share the rest.

    ``sources`` has source, source_size and weight. The driver reads three
    totals per round: the words left to share, and the weight and number of
    the sources still below their limit.
    """
    limit = most * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        over = F.col("weight") * level >= limit if full >= 0 else F.lit(False)
        used, weight, count = sources.agg(
            F.coalesce(F.sum(F.when(over, limit)), F.lit(0.0)), F.sum(F.when(~over, F.col("weight"))),
            F.count(F.when(over, 1))).first()
        if count == full or not weight:
            break
        level, full = (total - used) / weight, count
    return sources.withColumn("target", F.least(F.col("weight") * level, limit).cast("double"))


def settle(size: np.ndarray, chance: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Decide documents of one source, largest first; at most one keeps a chance between 0 and 1.

    A document far above the others' size would stay undecided to the end and
    leave its source off target. While all chances are equal, as on a leaf, it
    is paired with all smaller documents together instead of one by one.
    """
    chance, first = chance.copy(), 0
    common, words = chance[0], size.sum()
    while np.ptp(chance[first:]) < 1e-12 and size[first] * (len(size) - first) > LARGE * words:
        rest = words - size[first]
        if min(common * rest - (1 - common) * size[first], (1 - common) * rest - common * size[first]) < 0:
            break
        chance[first] = draw[first] < common
        common -= (chance[first] - common) * size[first] / rest
        words, first = rest, first + 1
        chance[first:] = common
    held = None
    for i in range(first, len(size)):
        if held is None:
            held = i
            continue
        up = min((1 - chance[held]) * size[held], chance[i] * size[i])
        down = min(chance[held] * size[held], (1 - chance[i]) * size[i])
        moved = up if draw[i] * (up + down) < down else -down
        for at, words in ((held, moved), (i, -moved)):
            chance[at] += words / size[at]
            if min(chance[at], 1 - chance[at]) < 1e-9:
                chance[at] = round(chance[at])
        if chance[held] in (0, 1):
            held = i if 0 < chance[i] < 1 else None
    return chance


def _settle_node(group: pd.DataFrame) -> pd.DataFrame:
    """Settle each source's undecided documents among themselves."""
    group = group.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
    chance = group["chance"].to_numpy(copy=True)
    undecided = np.flatnonzero(chance > 0)
    for rows in group.iloc[undecided].groupby("source", dropna=False).indices.values():
        rows = undecided[rows]
        chance[rows] = settle(*(group[c].to_numpy()[rows] for c in ("size", "chance", "draw")))
    group["copies"] += chance == 1
    group["chance"] = np.where(chance == 1, 0, chance)
    return group.drop(columns=["draw", "node"])


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, most: float = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``weights`` has source and weight; by default the weights 1, 2, 3 repeat.
    Returns doc_id, source, size (words), source_size, target, copies and taken
    (copies times size).
    """
    sizes = saved(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count(F.col("text")).alias("size")), "document_sizes")
    sources = saved(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source_sizes")
    if weights is None:
        sources = cyclic_weights(sources)
    else:
        given = weights.select(F.col("source").alias("given"), "weight")
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("given"))).drop("given")
    targets = saved(fill_targets(sources, most), "source_targets")
    times = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    named = targets.select(F.col("source").alias("named"), times.alias("factor"))

    leaves = max(1, -(-sizes.count() // LEAF_DOCUMENTS))
    factor = F.when(F.col("size") > 0, F.col("factor")).otherwise(0.0)
    state = sizes.join(named, F.col("source").eqNullSafe(F.col("named"))).select(
        "doc_id", "source", "size", F.floor(factor).cast("long").alias("copies"),
        (factor - F.floor(factor)).alias("chance"), F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(leaves)).alias("leaf"))
    settled, span, level = None, 1, 0
    while True:
        node = F.struct(F.floor(F.col("leaf") / span), F.pmod(F.xxhash64("source"), F.lit(min(span, leaves))))
        draw = (F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit(level)), F.lit(1 << 52)) / F.lit(float(1 << 52)))
        state = saved(state.withColumn("node", F.xxhash64(node)).withColumn("draw", draw)
                      .groupBy("node").applyInPandas(_settle_node, _DECIDED), "mix_decisions")
        done = state.where("chance = 0") if span < leaves else state.withColumn(
            "copies", F.col("copies") + F.when(F.col("chance") >= 0.5, 1).otherwise(0))
        settled = done if settled is None else settled.unionByName(done)
        if span >= leaves:
            break
        state, span, level = state.where("chance > 0"), span * FANIN, level + 1
    totals = targets.withColumnRenamed("source", "named")
    return settled.join(totals, F.col("source").eqNullSafe(F.col("named"))).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
