"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents are linked when their sets of distinct word shingles have a
Jaccard similarity of ``percent`` / 100 or more. The search is exact.

1. **Equal sets** are grouped by digest; one document stands for each.
2. **Blocks.** Shingles are hashed into groups, more groups than two linked
   sets can differ in elements. So two linked sets agree on the whole content
   of some group, and documents that agree on a group fall into one block.
   The few fullest groups connect most of them; all groups are then compared
   between the blocks found, so what is connected already adds nothing.
3. **Count vectors.** Within a block a set is a point: its number of shingles
   per group. A packed R-tree holds the points. The overlap of two sets is at
   most the sum of the smaller coordinate in each dimension; the same bound
   with a node's upper corner rules out whole branches. Surviving pairs are
   verified on the shingles themselves.
4. **Links** form connected components. Sets that are connected already are
   not compared again, so a group of copies costs little more than its size.

Large blocks are cut into tiles, and pairs of tiles are searched in separate
tasks.

Defined results: null, empty and blank texts have an empty set and no links; a
text with fewer words than a shingle has one shingle, the whole text; repeated
rows of one document id are linked like any copies; a document without an id
links nothing and is in the group of documents with its very shingles, if there
is one, else in none (null); further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliofeed.llm import packets
from heliofeed.llm.components import components
from heliofeed.llm.hashing import Words, mix, sequence_hash, text_blocks
from heliofeed.llm.storage import saved

SHINGLE_WORDS = 5
PERCENT = 80
#: Upper ends of the classes of set sizes that are grouped alike.
SIZE_CLASSES = np.unique((2 ** (np.arange(90) / 2)).astype(np.int64))
#: Groups of a set, in each of its size classes, by which blocks are begun.
FULLEST = 8
#: Documents of one block that are searched in one task.
TILE = 4096
#: Points below one R-tree node.
FANOUT = 32


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; A-Z count as a-z."""
    found = Words(data, offsets)
    hashes = found.hashes(lower=True)
    runs, sets = sequence_hash(hashes, words), []
    for first, last in zip(found.of[:-1], found.of[1:]):
        whole = last - first >= words
        sets.append(np.unique(runs[first:last - words + 1]) if whole
                    else sequence_hash(hashes[first:last], last - first) if last > first else hashes[:0])
    return sets


def _most_different(total: np.ndarray | int, percent: int):
    """The most elements in which two linked sets of ``total`` elements together can differ."""
    return total * (100 - percent) // (100 + percent)


def block_keys(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the contents of each set's fullest groups, the set each belongs to, and its place by fullness.

    Sets are grouped alike within a size class; a set near the top of its class
    also joins the next one. If a set can differ from a partner in d elements,
    it sends its d + 1 fullest groups. At least one of these is the same in the
    partner, which sends it too, as at most d groups of either are fuller. A
    set that fills d groups or fewer adds its empty groups.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    partner = sizes * 100 // percent
    own = np.searchsorted(SIZE_CLASSES, sizes)
    keys, owners, places, step = [np.zeros(0, np.uint64)], [sizes[:0]], [sizes[:0]], 0
    chosen = np.flatnonzero(_most_different(sizes + partner, percent) > 0)
    while len(chosen):
        level = own[chosen] + step
        top = SIZE_CLASSES[level]
        differ = _most_different(sizes[chosen] + np.minimum(partner[chosen], top), percent)
        groups = _most_different(2 * top, percent) * 9 // 8 + 2
        values = np.concatenate([sets[i] for i in chosen])
        at = np.repeat(np.arange(len(chosen)), sizes[chosen])
        group = ((values >> np.uint64(32)) * groups[at].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        heads = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (group[1:] != group[:-1])))
        filled = np.diff(np.append(heads, len(at)))
        at, group = at[heads], group[heads]
        key = mix(np.add.reduceat(mix(values), heads) + mix(((level[at] << 40) + group + 1).astype(np.uint64)))
        order = np.lexsort((key, -filled, at))
        at, group, key = at[order], group[order], key[order]
        count = np.bincount(at, minlength=len(chosen))
        place = np.arange(len(at)) - (np.cumsum(count) - count)[at]
        sent = place <= differ[at]
        keys.append(key[sent])
        owners.append(chosen[at[sent]])
        places.append(place[sent])
        for i in np.flatnonzero(count <= differ):
            empty = np.setdiff1d(np.arange(groups[i]), group[at == i]) + (level[i] << 40) + 1
            keys.append(mix(mix(empty.astype(np.uint64))))
            owners.append(np.full(len(empty), chosen[i]))
            places.append(count[i] + np.arange(len(empty)))
        chosen = chosen[partner[chosen] > top]
        step += 1
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(places)


def _stars(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per key its smallest id (keys, hubs), and edges that connect all ids that share a key."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    hub = np.repeat(ids[heads], np.diff(np.append(heads, len(keys))))
    return keys[heads], ids[heads], *_forest(ids[ids != hub], hub[ids != hub])


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One edge per connected id, to the smallest id of its component."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = ends[:len(a)], ends[len(a):], np.arange(len(ids))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = root != np.arange(len(ids))
    return ids[moved], ids[root[moved]]


def _meetings(sets: DataFrame) -> DataFrame:
    """Edges that connect all ids that share a key, of rows (id, keys)."""
    slots = packets.slot_count(sets.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(x, np.uint64) for x in batch.column(1).to_pylist()]
            ids = np.repeat(batch.column(0).to_numpy(), [len(x) for x in own])
            if len(ids):
                key, hub, a, b = _stars(np.concatenate(own), ids)
                slot = np.concatenate([packets.slot_of(key, slots), -1 - packets.slot_of(mix(a), slots)])
                yield packets.pack(slot, {"a": np.concatenate([key.view(np.int64), a]), "b": np.concatenate([hub, b])})

    def meet(table: pa.Table) -> pa.Table:
        a, b = packets.unpack(table, "a", np.int64), packets.unpack(table, "b", np.int64)
        a, b = _forest(a, b) if table.column("slot")[0].as_py() < 0 else _stars(a, b)[2:]
        return pa.table({"a": a, "b": b})

    return sets.mapInArrow(send, packets.schema("a", "b")).groupBy("slot").applyInArrow(meet, "a long, b long")


def _blocks(first: DataFrame) -> DataFrame:
    """Distinct sets that agree on a group with another one: (vertex, component)."""
    begun = components(_meetings(first.select("first_id", "fullest"))).withColumnRenamed("component", "begun")
    placed = saved(first.join(begun, first["first_id"] == begun["vertex"], "left")
                   .select("first_id", F.coalesce("begun", "first_id").alias("block"), F.col("begun").isNotNull().alias("met"), "keys"), "begun_blocks")
    whole = components(_meetings(placed.select("block", "keys"))).withColumnRenamed("vertex", "block")
    return (placed.select("first_id", "block", "met").join(whole, "block", "left").where("met OR component IS NOT NULL")
            .select(F.col("first_id").alias("vertex"), F.coalesce("component", "block").alias("component")))


class PointTree:
    """A packed R-tree of count vectors, searched by the bound on the overlap."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        width = 1 << int(np.clip(np.ceil(np.log2(self.sizes.max())) + 1, 4, 10))
        self.points = np.stack([np.bincount((s & np.uint64(width - 1)).astype(np.int64), minlength=width) for s in sets])
        self.points = self.points.astype(np.uint8 if self.points.max() < 256 else np.int32)
        self.corners = np.maximum.reduceat(self.points, np.arange(0, len(sets), FANOUT), axis=0)

    def search(self, i: int, percent: int, wanted: np.ndarray) -> np.ndarray:
        """Points among ``wanted`` whose sets may be linked with set i."""
        size = self.sizes[i]
        wanted = wanted & (self.sizes * 100 >= size * percent) & (size * 100 >= self.sizes * percent)
        nodes = np.flatnonzero(np.bitwise_or.reduceat(wanted, np.arange(0, len(wanted), FANOUT)))
        least = -(-size * percent // 100)
        nodes = nodes[self._bound(self.corners[nodes], i) >= least]
        rows = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        rows = rows[rows < len(wanted)]
        rows = rows[wanted[rows]]
        bound = self._bound(self.points[rows], i)
        return rows[bound * (100 + percent) >= percent * (self.sizes[rows] + size)]

    def _bound(self, corners: np.ndarray, i: int) -> np.ndarray:
        return np.minimum(corners, self.points[i]).sum(axis=1, dtype=np.int64)


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one of its connected group; sets must not be empty."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets = [sets[i] for i in order]
    tree, group = PointTree(sets), np.arange(len(sets))
    flat, bounds = np.concatenate(sets), np.concatenate([[0], np.cumsum(tree.sizes)])
    for i in range(1, len(sets)):
        wanted = group != group[i]
        wanted[i:] = False
        rows = tree.search(i, percent, wanted)
        if not len(rows):
            continue
        count = tree.sizes[rows]
        starts = np.cumsum(count) - count
        values = flat[np.repeat(bounds[rows] - starts, count) + np.arange(count.sum())]
        place = np.minimum(np.searchsorted(sets[i], values), len(sets[i]) - 1)
        common = np.add.reduceat(sets[i][place] == values, starts, dtype=np.int64)
        linked = rows[100 * common >= percent * (count + len(sets[i]) - common)]
        if len(linked):
            joined = np.unique(np.append(group[linked], group[i]))
            group[np.isin(group, joined)] = joined[0]
    out = np.empty(len(sets), np.int64)
    out[order] = order[group]
    return out


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document its number of distinct shingles and its group of near duplicates.

    Returns doc_id, n_shingles and component_id, the smallest document id that
    can be reached by links, the document itself included.
    """
    spark = docs.sparkSession
    slots = packets.slot_count(spark)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for _, _, data, offsets in text_blocks(batch.column(1)) for s in shingle_sets(data, offsets, words)]
            keys, owner, place = block_keys(sets, percent)
            order = np.lexsort((place, owner))
            keys, owner, place = keys[order], owner[order], place[order]
            cuts = np.searchsorted(owner, np.arange(len(sets) + 1)).tolist()
            heads = np.searchsorted(owner[place < FULLEST], np.arange(len(sets) + 1)).tolist()
            fullest = keys[place < FULLEST]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                 pa.array([int(mix(~s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                 pa.array([fullest[i:j].tobytes() for i, j in zip(heads[:-1], heads[1:])], pa.binary()),
                 pa.array([keys[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())],
                ["doc_id", "n_shingles", "digest_1", "digest_2", "fullest", "keys"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sets = saved(texts.mapInArrow(profile, "doc_id long, n_shingles long, digest_1 long, digest_2 long, fullest binary, keys binary"), "shingle_sets")
    digest = ["n_shingles", "digest_1", "digest_2"]
    first = saved(sets.where("n_shingles > 0 and doc_id is not null").groupBy(*digest).agg(
        F.min("doc_id").alias("first_id"), F.any_value("fullest").alias("fullest"), F.any_value("keys").alias("keys")), "distinct_sets")

    members = _blocks(first)
    members = saved(members, "block_members")
    tiles = members.groupBy("component").agg(F.ceil(F.count("*") / TILE).alias("tiles"), F.count("*").alias("n")).where("n > 1")
    members = members.join(tiles, "component").select(
        F.col("vertex").alias("doc_id"), "component", "tiles", F.pmod(F.xxhash64("vertex"), "tiles").alias("tile"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for _, _, data, offsets in text_blocks(batch.column(1)) for s in shingle_sets(data, offsets, words)]
            rows = []
            for doc, block, tiles, tile, own in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4)), sets):
                block = mix(np.array([block], np.int64))
                for other in range(tiles):
                    pair = mix(mix(block + np.uint64(min(tile, other))) + np.uint64(max(tile, other)))
                    rows.append((int(packets.slot_of(pair, slots)[0]), int(pair.view(np.int64)[0]), doc, own.tobytes()))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["slot", "tile_pair", "doc_id", "shingles"])

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([("tile_pair", "ascending"), ("doc_id", "ascending")])
        pair, ids = table.column("tile_pair").to_numpy(), table.column("doc_id").to_numpy()
        cuts = [0, *(np.flatnonzero(pair[1:] != pair[:-1]) + 1), len(pair)]
        a, b = [], []
        for low, high in zip(cuts[:-1], cuts[1:]):
            own = [np.frombuffer(x, np.uint64) for x in table.column("shingles").slice(low, high - low).to_pylist()]
            a.append(ids[low:high])
            b.append(ids[low:high][linked_groups(own, percent)])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    # The same join at any size: a broadcast of the members would end at some number of documents.
    links = (texts.join(members.hint("merge"), "doc_id").mapInArrow(place, "slot int, tile_pair long, doc_id long, shingles binary")
             .groupBy("slot").applyInArrow(search, "a long, b long"))
    groups = components(links).withColumnRenamed("vertex", "first_id")
    return (sets.drop("fullest", "keys").join(first.drop("fullest", "keys").join(groups, "first_id", "left"), digest, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id")))
