"""Reading input tables and writing the tables a job publishes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoaudience.session import new_run_dir


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read Parquet table ``name`` from folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def write_clustered(df: DataFrame, path: str, key: str, *tie_breakers: str, mode: str = "overwrite") -> None:
    """Write Parquet with close ``key`` values stored together (``CLUSTER BY``).

    Range partitioning plus a sort inside each file gives tight per-file and
    per-row-group min/max statistics, so later filters and joins on the key
    skip most of the data.  ``tie_breakers`` extend the range key so that one
    key holding a large share of the rows is split over several files instead
    of one task.  The rows are unchanged.
    """
    cols = [key, *tie_breakers]
    df.repartitionByRange(*[F.col(c) for c in cols]).sortWithinPartitions(*cols).write.mode(mode).parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` (``CREATE OR REPLACE``); return it as stored."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder and read back, for plans that use it more than once."""
    return replace_table(df, new_run_dir(df.sparkSession, name))
