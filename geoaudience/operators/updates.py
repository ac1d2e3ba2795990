"""Row updates on immutable tables.

An ``UPDATE`` becomes a projection that returns the next snapshot: the row
count never changes and rows the condition does not select keep their values.
A join-update first reduces the source to one row per key, so duplicate
source keys can never multiply target rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, column: str, value: Column, condition: Column) -> DataFrame:
    """Set ``column`` to ``value`` where ``condition`` is true (not false or NULL)."""
    return df.withColumn(column, F.when(condition, value).otherwise(F.col(column)))


def smallest_per_key(source: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """One row per non-NULL key with the smallest non-NULL value."""
    return (
        source.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.min(value).alias(out))
    )


def left_join_spreading_nulls(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` in which rows with a NULL key are spread over all tasks.

    They match nothing, but a join on the key alone would send them all to one
    task.  A second join column, 0 for every real key, differs among them.
    """
    spread = F.when(F.col(key).isNull(), F.xxhash64(*df.columns)).otherwise(F.lit(0))
    # Zero for every key, in a form the optimizer does not fold into a constant.
    zero = F.pmod(F.xxhash64(key), F.lit(1))
    return df.withColumn("__spread", spread).join(
        lookup.withColumn("__spread", zero), [key, "__spread"], "left"
    ).drop("__spread")


def fill_from(
    df: DataFrame,
    key: str,
    target: str,
    lookup: DataFrame,
    lookup_key: str,
    lookup_value: str,
) -> DataFrame:
    """Fill NULL ``target`` with the smallest lookup value for the row's ``key``.

    Existing values never change; a NULL key never matches.
    """
    reduced = smallest_per_key(lookup, lookup_key, lookup_value, "__fill").withColumnRenamed(lookup_key, key)
    joined = left_join_spreading_nulls(df, reduced, key)
    return joined.withColumn(target, F.coalesce(F.col(target), F.col("__fill"))).select(*df.columns)
