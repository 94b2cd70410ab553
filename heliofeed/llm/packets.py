"""Columns of numbers that travel between tasks as packed arrays.

A record of two or three hashes is far smaller than the row that would carry
it. A map task therefore packs its records by slot, a range of the grouping
hash, into one row per slot, and Spark shuffles and groups those rows. All
records with one grouping hash meet in one slot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def slot_count(spark: SparkSession) -> int:
    """Two slots per shuffle partition: a slot's share then follows the cluster's own sizing."""
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def slot_of(hashes: np.ndarray, slots: int) -> np.ndarray:
    return (((hashes >> np.uint64(40)) * np.uint64(slots)) >> np.uint64(24)).astype(np.int32)


def pack(slot: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per slot; each column holds its records' values as raw bytes."""
    order = np.argsort(slot, kind="stable")
    slot = slot[order]
    cuts = np.flatnonzero(np.diff(slot)) + 1
    bounds = list(zip([0, *cuts], [*cuts, len(slot)])) if len(slot) else []
    arrays = [pa.array([slot[a] for a, _ in bounds], pa.int32())]
    for values in columns.values():
        values = values[order]
        arrays.append(pa.array([values[a:b].tobytes() for a, b in bounds], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, ["slot", *columns])


def unpack(table: pa.Table, name: str, dtype) -> np.ndarray:
    parts = [np.frombuffer(x, dtype) for x in table.column(name).to_pylist()]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def schema(*names: str) -> str:
    return ", ".join(["slot int", *(f"{n} binary" for n in names)])
