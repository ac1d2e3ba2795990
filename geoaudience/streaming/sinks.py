"""An exactly-once, update-mode sink keyed by a set of columns.

Structured Streaming emits, in update mode, the new value of every key a
micro-batch changed.  :func:`keyed_update_sink` appends those rows to a
Parquet log partitioned by ``batch_id``, each batch overwriting its own
folder, so a batch replayed after a failure replaces its own
output instead of adding to it.  :func:`read_latest` returns the current
value of every key: the row from the latest batch that touched it (an
aggregation, so it is reduced map-side).  :func:`compact` rewrites the log as
a single batch when it grows long.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def keyed_update_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that logs each batch's updated rows under ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # Written as a folder of its own, a batch without rows still leaves its columns.
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={int(batch_id)}")

    return write


def read_latest(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Current value of every key: the row of the latest batch (NULL keys are keys too)."""
    log = spark.read.parquet(path)
    values = [c for c in columns if c not in keys]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__v")
    )
    return latest.select(*[F.col(c) if c in keys else F.col(f"__v.{c}").alias(c) for c in columns])


def compact(spark: SparkSession, path: str, out: str, keys: list[str], columns: list[str]) -> None:
    """Write the current values of a log at ``path`` to ``out`` as one batch."""
    read_latest(spark, path, keys, columns).withColumn(BATCH_COLUMN, F.lit(0)).write.mode(
        "overwrite"
    ).partitionBy(BATCH_COLUMN).parquet(out)
