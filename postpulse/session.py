"""Session settings the engine relies on, and where jobs keep their state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Post times are naive wall-clock text that the engine reads as UTC, and
# window bounds are rendered as UTC text, so every job pins the session zone.
SESSION_TIME_ZONE = "UTC"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings every job depends on.

    Only settings that change results are forced (the time zone).  Adaptive
    execution is switched on when the deployment left it unset, because the
    windowed aggregates and reconciliation joins rely on it to coalesce small
    shuffle partitions and to split skewed ones.
    """
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    if spark.conf.get("spark.sql.adaptive.enabled", None) is None:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, published snapshots and written tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session with no
    such setting gets a fresh private folder; a cluster session without one is
    an error, because a machine-local folder is not visible to every executor
    and does not survive the loss of one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="postpulse-")
        sc.setCheckpointDir(folder)
        return (sc.getCheckpointDir() or folder).rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder every executor "
        "can reach (HDFS, S3, ...) before running stateful or publishing jobs"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under :func:`work_dir` for one run of ``job``."""
    return f"{work_dir(spark)}/postpulse/{job}-{uuid.uuid4().hex[:12]}"


# The state of a windowed aggregation without a watermark grows without
# bound, so streaming jobs keep it in RocksDB (off-heap, spilled to local
# disk, checkpointed incrementally) instead of the JVM-heap default.
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure_streaming(spark: SparkSession) -> SparkSession:
    """Session settings for stateful streaming jobs.

    Switches the state store to RocksDB unless the deployment chose a
    provider of its own.  A restarted query keeps the provider its
    checkpoint was created with, whatever the session says.
    """
    configure(spark)
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, DEFAULT_STATE_STORE) == DEFAULT_STATE_STORE:
        spark.conf.set(key, ROCKSDB_STATE_STORE)
    return spark
