"""Spark session settings and shared output locations.

Every job in the package is a lazy DataFrame transformation; the only
things this module decides are session-wide settings (UTC time zone,
adaptive execution) and where jobs write the tables they persist.

Persisted tables go under a *work root*: the ``reelrank.work.dir`` setting
when the session has one, else the cluster-wide ``spark.checkpoint.dir``.
Each write goes to a fresh, uniquely named folder, so nothing a job writes
ever replaces or deletes data that it did not create in the same run.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

WORK_DIR_KEY = "reelrank.work.dir"
CHECKPOINT_KEY = "spark.checkpoint.dir"
FIRST_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

#: Rows of the largest table per partition that a shuffle starts with.
ROWS_PER_PARTITION = 250_000

# Settings every job relies on: calendar features are defined in UTC, and
# adaptive execution re-plans joins (broadcast conversion when a side is
# measured small, skewed-partition splitting) from runtime statistics.
# A task's memory is bounded by its share of the rows, above all where every
# id is a group: files are read in small pieces, and small partitions of a
# shuffle are joined only up to a moderate size.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "reelrank",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's required settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_SETTINGS)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to an existing session (idempotent)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    ensure_checkpoint_dir(spark)
    return spark


def size_shuffles(spark: SparkSession, rows: int) -> int:
    """Let shuffles start with partitions in proportion to ``rows``; returns their number.

    The session's own number is the least, so small tables keep it.  With a fixed number, a
    task that groups or joins by id needs more memory the more rows there are.  Adaptive
    execution joins partitions that turn out small.
    """
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_PARTITION))
    spark.conf.set(FIRST_PARTITIONS_KEY, str(parts))
    return parts


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only when unset.

    On a cluster the folder comes from ``spark.checkpoint.dir`` (shared
    storage).  A fresh local folder is only made for local-mode sessions
    that have no setting, such as unit tests.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at shared storage "
            "reachable from every executor")
    local = tempfile.mkdtemp(prefix="reelrank-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Folder under which jobs write their persisted tables."""
    explicit = spark.conf.get(WORK_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    configured = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    base = configured or ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/reelrank-tables"


def fresh_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A new, unique folder path for one written table."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    base = (root or work_root(spark)).rstrip("/")
    return f"{base}/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used by Python code."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
