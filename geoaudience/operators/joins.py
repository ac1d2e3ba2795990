"""Join helper: a broadcast that is decided by a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Largest side, in rows, that a join broadcasts after counting it.  A row of
# the narrow lookup tables broadcast here is well under 200 bytes, so the cap
# keeps a broadcast below a few hundred MB per executor.  A session can
# change it with the setting below.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Largest side in bytes: its texts as stored, and 16 bytes for any other value.
BROADCAST_BYTES = 512 * 1024 * 1024
BROADCAST_ROWS_SETTING = "spark.geoaudience.broadcastMaxRows"


def broadcast_row_cap(spark, max_rows: int | None = None) -> int:
    """``max_rows`` if given, else the session setting, else the default cap."""
    if max_rows is not None:
        return max_rows
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df`` is within the row cap and the byte limit (measured, not estimated)."""
    width = F.lit(0)
    for f in df.schema.fields:
        text = isinstance(f.dataType, StringType)
        width = width + (F.coalesce(F.octet_length(f.name), F.lit(0)) if text else F.lit(16))
    rows, size = df.agg(F.count(F.lit(1)), F.sum(width.cast("long"))).first()
    return rows <= broadcast_row_cap(df.sparkSession, max_rows) and (size or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` only after counting it; above ``max_rows`` force a shuffle join.

    Use this for derived tables whose size the optimizer underestimates,
    such as exploded covers: Spark sizes an ``explode`` like its input, so
    without the check a cover hundreds of times larger than its source
    could be broadcast.  The sort-merge fallback keeps adaptive skew handling.
    Inputs whose size Spark measures correctly (scans, or aggregations that
    adaptive execution sizes at run time) should use a plain join instead.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df.hint("merge")
