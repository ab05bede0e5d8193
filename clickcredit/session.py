"""Session settings and the shared folder where jobs publish tables and keep progress."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins from
# measured sizes (broadcasting only what is measured small), coalesces small
# shuffle partitions and splits skewed ones; RocksDB keeps streaming state off-heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join partition even when that needs one more shuffle (for example
    # before the per-visitor aggregate that follows the lead join).
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Sorted data saved with checkpoint() (as-of search, row numbering) is removed once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def local_session(
    app_name: str = "clickcredit", cores: int | str = "*", shuffle_partitions: int = 8, conf: dict | None = None
) -> SparkSession:
    """A local-mode session with the recommended settings (for tests and single-machine runs)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write their tables, exports and progress below it, so that any
    executor can read them and a restarted application finds them again. The
    configured folder is used, not the per-application subfolder Spark makes
    inside it for ``checkpoint()``, which would change on every restart.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and sc.getCheckpointDir():
        folder = sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        # A single-machine session has no cluster to share with: use a fresh local folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickcredit-"))
        folder = sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    return folder.rstrip("/")


# Layout version of everything jobs keep between runs (state, checkpoints, tables).
# Raised whenever that layout changes, so a new version never resumes from old state.
LAYOUT_VERSION = 5


def job_dir(spark: SparkSession, job: str) -> str:
    """Output folder of one job below the shared folder."""
    return f"{shared_dir(spark)}/clickcredit/layout={LAYOUT_VERSION}/{job}"


def source_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable folder of one restartable job reading one source folder."""
    import hashlib

    return f"{job_dir(spark, job)}/source={hashlib.sha1(data_dir.encode()).hexdigest()[:12]}"
