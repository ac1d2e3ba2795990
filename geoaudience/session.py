"""Where jobs keep the tables they write.

Jobs that materialise intermediate or published tables write them under the
shared folder the cluster names in ``spark.checkpoint.dir``.  When that setting
is absent and Spark runs in local mode (tests, a laptop), a private folder is
created and registered as the checkpoint directory.  On a cluster without the
setting the job refuses to run rather than writing to a machine-local folder
that other executors cannot see.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_PACKAGE_FOLDER = "geoaudience"
# Folder under which jobs keep their published tables from run to run.
OUTPUT_ROOT_SETTING = "spark.geoaudience.outputRoot"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "their tables and checkpoints"
        )
    root = tempfile.mkdtemp(prefix="geoaudience-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable directory."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{checkpoint_root(spark)}/{_PACKAGE_FOLDER}/{job}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, job: str) -> str:
    """Where ``job`` publishes: its folder under the output root, or a fresh one if none is set."""
    root = spark.conf.get(OUTPUT_ROOT_SETTING, None)
    return f"{root.rstrip('/')}/{job}" if root else new_run_dir(spark, job)


# Session settings recommended for the jobs on a large cluster (tens of TB of
# signals, hundreds to thousands of executors).  The library never applies them
# itself -- the caller owns the session -- but every job is designed around them.
SCALE_CONF = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed
    # ones (hot devices, hot cells), and turn joins into broadcasts when a
    # side turns out small after an aggregation.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    # Start with enough shuffle partitions for the largest stage (about
    # 256 MB each); adaptive execution merges them for smaller stages.
    "spark.sql.shuffle.partitions": "20000",
    # Larger scan splits keep the task count of a 100 TB scan manageable.
    "spark.sql.files.maxPartitionBytes": "512m",
    # Static broadcasts only for inputs Spark can size from files; exploded
    # covers are counted before they are broadcast (operators.joins).
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "128m",
    # Streaming state for exact distinct devices lives off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
