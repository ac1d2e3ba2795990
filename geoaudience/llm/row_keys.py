"""A key for every row of a table whose ids may repeat or be missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoaudience.session import new_run_dir

ROW = "__row"


def with_row_keys(df: DataFrame, job: str) -> DataFrame:
    """``df`` with the column ``ROW``: a number that is unique and never NULL.

    The rows are read back from a stored copy, so that every later look at
    them finds the same number on the same row.
    """
    path = new_run_dir(df.sparkSession, job)
    df.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)
