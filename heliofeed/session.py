"""Session settings and shared locations.

All feed times are UTC, so every job pins the session time zone to UTC before
it builds a plan. Jobs that write tables or checkpoints put them under the
shared folder the cluster names in ``spark.checkpoint.dir``; only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

log = logging.getLogger(__name__)


def build_session(master: str = "local[*]", app_name: str = "heliofeed",
                  shuffle_partitions: int | None = 8, extra: dict | None = None) -> SparkSession:
    """A session for local runs and tests: UTC, AQE on, web UI off.

    ``shuffle_partitions=None`` leaves the cluster's own setting.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Settings that all feed jobs rely on.

    Feed times are UTC wall-clock text, parsed and formatted in UTC. Of a
    repeated name in a JSON object the last value counts.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a Spark Connect session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``, else the context's checkpoint folder.
    A local session without either gets a fresh temporary folder, which then
    becomes its checkpoint folder; a cluster session without one is refused,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = _context(spark)
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or (sc.getCheckpointDir() if sc else None)
    if configured:
        return configured.rstrip("/")
    if sc is None or not (sc.master or "").startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="heliofeed-")
    sc.setCheckpointDir(folder)
    try:
        spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    except Exception:
        log.info("session does not take %s at run time; using the context's checkpoint folder", CHECKPOINT_DIR_KEY)
    return folder


def run_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A new folder for one run of ``job`` under ``root`` or the shared folder."""
    base = (root or shared_dir(spark)).rstrip("/")
    return f"{base}/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder; returns it.

    A Spark Connect session checkpoints where its server's
    ``spark.checkpoint.dir`` points.
    """
    folder = shared_dir(spark)
    sc = _context(spark)
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder
