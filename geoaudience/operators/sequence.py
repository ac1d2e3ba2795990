"""Row numbering that does not funnel a hot group, or a whole table, into one task.

``row_number()`` over a window puts every row of a partition key in one task,
and an unpartitioned window puts the whole table there.  Both functions below
number rows exactly like ``row_number`` but split the work:

* :func:`number_within` numbers rows inside each key group.  Rows are first
  numbered inside (key, bucket) sub-groups, where the bucket is a coarse value
  that never decreases along the sort order (the second of a timestamp, say).
  The sub-group sizes are small per key (one row per bucket), so their running
  totals are cheap, and each row's number is its sub-group offset plus its
  local number.
* :func:`number_globally` gives gap-free 1..n over a whole table.  A global
  sort range-partitions the rows into balanced, ordered partitions; each row
  gets its position inside its partition, the result is checkpointed so the
  assignment is fixed, and the per-partition counts (one row per partition, so
  a proven bound) are broadcast as offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoaudience.session import ensure_checkpoint_dir


def number_within(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    bucket: Column,
    out: str,
) -> DataFrame:
    """Add ``out`` = ``row_number()`` over ``partition by keys order by order``.

    ``bucket`` must be non-NULL and non-decreasing along ``order`` within a key.
    Keys are compared as one struct, so NULL keys group together and the
    numbering window and the offset join share one hash partitioning: the
    rows are shuffled once, and only the small per-bucket counts move again.
    The input is evaluated twice -- once, narrowly, for the per-bucket counts
    (partially aggregated before their shuffle) and once for the numbering --
    which costs a column-pruned rescan instead of caching the rows.
    """
    keyed = df.withColumn("__grp", F.struct(*keys)).withColumn("__bucket", bucket)
    sizes = keyed.groupBy("__grp", "__bucket").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy("__grp").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "__grp", "__bucket", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset")
    )
    local = keyed.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__grp", "__bucket").orderBy(*order))
    )
    numbered = local.join(offsets, ["__grp", "__bucket"])
    return numbered.withColumn(out, (F.col("__offset") + F.col("__local")).cast("int")).drop(
        "__grp", "__bucket", "__local", "__offset"
    )


def second_bucket(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock timestamp; NULL sorts last.

    Built from the date and time fields, so it does not depend on the session
    time zone.  Per key the offsets hold at most one row per second (2.7M
    for a month), and one numbering task holds at most one key's rows of one
    second.
    """
    seconds = (
        F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )
    return F.coalesce(seconds, F.lit(1 << 62))


def number_globally(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Add ``out`` = 1..n in ``order`` over the whole frame, without one task."""
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.orderBy(*order)
    tagged = ranged.withColumn("__part", F.spark_partition_id()).withColumn(
        "__mono", F.monotonically_increasing_id()
    )
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    position = F.col("__mono") - F.col("__part").cast("long") * F.lit(1 << 33)
    return (
        tagged.join(F.broadcast(offsets), "__part")
        .withColumn(out, F.col("__offset") + position + 1)
        .drop("__part", "__mono", "__offset")
    )
