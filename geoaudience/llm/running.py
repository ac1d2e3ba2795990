"""Running totals that never put a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A group is cut into this many slices of equal expected size, so one task
# sums a 4096th of even the largest group.
SLICE_BITS = 12


def total_before(df: DataFrame, group: Column, ticket: Column, value: Column, out: str, ties: list[Column] = ()) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the group's rows with a lower ticket.

    ``ticket`` is a 64-bit hash and puts the rows of a group into a random but
    repeatable order; rows of equal tickets follow in the order of ``ties``.
    Rows are summed inside slices of the ticket range, and each slice starts
    at the total of the slices before it.  A NULL group is a group.
    """
    sliced = df.withColumns(
        {"__group": F.struct(group.alias("g")), "__ticket": ticket, "__value": value}
    ).withColumn("__slice", F.shiftrightunsigned("__ticket", 64 - SLICE_BITS))
    before = Window.partitionBy("__group").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy("__group", "__slice")
        .agg(F.sum("__value").alias("__sum"))
        .select("__group", "__slice", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__start"))
    )
    inside = (
        Window.partitionBy("__group", "__slice")
        .orderBy("__ticket", *ties)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced.withColumn("__inside", F.coalesce(F.sum("__value").over(inside), F.lit(0)))
        .join(starts, ["__group", "__slice"])
        .withColumn(out, F.col("__start") + F.col("__inside"))
        .drop("__group", "__slice", "__ticket", "__value", "__inside", "__start")
    )
