"""Session helpers: a tuned local session for tests and laptops, and the shared work folder.

Jobs that cut lineage or persist intermediate tables write below the folder the cluster names in
``spark.checkpoint.dir``.  That setting is read from the running session; only a local session that
lacks it gets a fresh private folder, so the same code never falls back to machine-local disk on a
cluster.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings every job relies on: adaptive execution (runtime broadcast conversion, partition
# coalescing and skew-join splitting for the hot establishment), UTC time and Arrow transfer.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streams remember every record number they have seen; this store keeps that on disk, not in memory.
    "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
    # Checkpoints go once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The derived measures and completeness tests collapse into one wide expression per stage. A
    # generated method above 8000 bytes of bytecode is never JIT-compiled by the JVM and runs
    # interpreted, several times slower than Spark's per-operator code; this limit makes Spark fall
    # back for exactly those stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "panelforge") -> SparkSession:
    """Build (or fetch) a local session with the recommended settings and the UI switched off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only for a local session."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="panelforge-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, "panelforge-runs", f"{job}-{uuid.uuid4().hex[:12]}")
    return path


def table_folder(spark: SparkSession, job: str, source: str) -> str:
    """Where ``job`` keeps its table for the tables in ``source``: the same folder on every run.

    A re-run overwrites the table instead of adding one. The folder lies below ``spark.checkpoint.dir``.
    """
    base = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None) or ensure_checkpoint_dir(spark)
    digest = hashlib.sha256(source.encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/panelforge-tables/{job}-{digest}"
