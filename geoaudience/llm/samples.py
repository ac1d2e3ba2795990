"""Bounded, repeatable samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def is_held_out(id_column: str = "doc_id"):
    """Rows whose CRC-32 of the id as text leaves 2 when divided by 4; a NULL id does not."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def first_per_label(rows: DataFrame, label: str, order: str, most: int) -> DataFrame:
    """The rows of at most ``most`` ids of each label, those with the lowest hash of ``order``.

    Only ids and labels are ranked; the other columns never leave the scan
    unless their row is chosen.  Rows with a NULL id are left out.
    """
    # About twice as many as needed pass the limit on the hash, so no task ranks all rows of a label.
    counts = F.broadcast(rows.groupBy(label).agg((F.lit(2.0 * most + 50) / F.count("*")).alias("__share")))
    lowest = F.xxhash64(order) / F.lit(float(1 << 64)) + 0.5 <= F.col("__share")
    place = F.row_number().over(Window.partitionBy(label).orderBy(F.xxhash64(order), order))
    ranked = rows.select(order, label).join(counts, label).where(lowest).withColumn("__place", place).where(F.col("__place") <= most)
    return rows.join(F.broadcast(ranked.select(order).distinct()), order, "left_semi")
