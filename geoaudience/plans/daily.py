"""Daily batch jobs over date-partitioned signals.

* :func:`daily_partition_run` aggregates one arrival day per cell into that
  day's ``dt=`` folder unless its ``_SUCCESS`` marker exists (checked through
  Hadoop's filesystem API, so it works on any shared filesystem).
* :func:`daily_backfill` runs every unfinished day in one job: a single
  shuffle groups all pending days, a dynamic partition overwrite writes one
  folder per day, and each day's marker is written after its data.  A
  restart redoes only days without a marker.
* :func:`merge_arrival_days` keeps statistics by the day a signal happened.
  Late rows update days already published.  Its state holds one row per
  (event day, cell, device, arrival day), so distinct devices stay exact and
  re-merging an arrival day replaces its own contribution instead of adding
  it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoaudience.plans.signals import cell_stats
from geoaudience.session import ensure_checkpoint_dir, output_dir
from geoaudience.sources.files import gather_partitions, overwrite_partitions, path_exists, read_or_empty, touch
from geoaudience.sources.tables import read_table

DAY_STATS_COLUMNS = ["grid_cell_id", "unique_devices", "total_signals", "first_seen", "last_seen"]
DAY_STATS_SCHEMA = (
    "grid_cell_id BIGINT, unique_devices BIGINT, total_signals BIGINT, "
    "first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ"
)
DEFAULT_RUN_DATE = "2024-03-15"


def _day(d) -> F.Column:
    return F.lit(str(d)).cast("date")


def day_folder(output_root: str, run_date) -> str:
    return f"{output_root.rstrip('/')}/dt={run_date}"


def day_rows(signals: DataFrame, run_date, date_column: str = "observation_date") -> DataFrame:
    """The rows of one arrival day; on a date-partitioned source only that folder is read."""
    return signals.where(F.col(date_column) == _day(run_date))


def daily_partition_run(
    signals: DataFrame,
    output_root: str,
    run_date=DEFAULT_RUN_DATE,
    force: bool = False,
    date_column: str = "observation_date",
) -> bool:
    """Aggregate one arrival day per cell into ``dt=run_date``; return whether it ran.

    Skipped when the day's ``_SUCCESS`` marker exists, unless ``force``.  Only
    the day's rows are read (a partition filter on a partitioned source).  The
    folder is overwritten, sorted by cell, and the marker follows the data.
    """
    spark = signals.sparkSession
    folder = day_folder(output_root, run_date)
    if not force and path_exists(spark, f"{folder}/_SUCCESS"):
        return False
    stats = cell_stats(day_rows(signals, run_date, date_column), "grid_cell_id").select(*DAY_STATS_COLUMNS)
    stats.orderBy("grid_cell_id").write.mode("overwrite").parquet(folder)
    touch(spark, f"{folder}/_SUCCESS")
    return True


def read_day(spark: SparkSession, output_root: str, run_date) -> DataFrame:
    return spark.read.parquet(day_folder(output_root, run_date)).select(*DAY_STATS_COLUMNS)


def arrival_days(signals: DataFrame, date_column: str = "observation_date") -> list:
    """Distinct arrival days, ascending (one small row per day)."""
    return [r[0] for r in signals.select(date_column).distinct().orderBy(date_column).collect()]


def daily_backfill(signals: DataFrame, output_root: str, date_column: str = "observation_date") -> list:
    """Run every arrival day that has no marker; return the days written.

    All pending days are aggregated and written in one pass, so no day is
    written twice; markers are written after the data commit.
    """
    spark = signals.sparkSession
    pending = [
        d for d in arrival_days(signals, date_column)
        if not path_exists(spark, f"{day_folder(output_root, d)}/_SUCCESS")
    ]
    if not pending:
        return []
    rows = signals.where(F.col(date_column).isin([_day(d) for d in pending]))
    stats = cell_stats(rows, F.col(date_column).alias("dt"), "grid_cell_id")
    # Range partitioning keeps each day's files few and sorted by cell without
    # putting a whole day into one task.
    overwrite_partitions(
        stats.repartitionByRange("dt", "grid_cell_id").sortWithinPartitions("dt", "grid_cell_id"),
        output_root,
        "dt",
    )
    for d in pending:
        touch(spark, f"{day_folder(output_root, d)}/_SUCCESS")
    return pending


def read_backfill(spark: SparkSession, output_root: str) -> DataFrame:
    """The whole daily output with ``dt`` as ``observation_date``."""
    df = read_or_empty(spark, output_root, f"{DAY_STATS_SCHEMA}, dt DATE")
    return df.select(F.col("dt").alias("observation_date"), *DAY_STATS_COLUMNS)


EVENT_STATS_COLUMNS = ["event_date", *DAY_STATS_COLUMNS]
EVENT_STATS_SCHEMA = f"{DAY_STATS_SCHEMA}, event_date DATE"


def _arrival_marker(root: str, day) -> str:
    return f"{root}/_arrivals/dt={day}/_MERGED"


def merge_arrival_days(signals: DataFrame, root: str, days) -> list:
    """Merge arrival ``days`` into the event-day statistics under ``root``.

    Days already merged are skipped.  Returns the days merged.
    """
    spark = signals.sparkSession
    ensure_checkpoint_dir(spark)
    todo = [d for d in days if not path_exists(spark, _arrival_marker(root, d))]
    if not todo:
        return []
    state_path, stats_path = f"{root}/state", f"{root}/stats"
    arrived = (
        signals.where(F.col("observation_date").isin([_day(d) for d in todo]))
        .where(F.col("observation_ts").isNotNull())
        .groupBy(
            F.to_date("observation_ts").alias("event_date"),
            "grid_cell_id",
            "device_id",
            F.col("observation_date").alias("arrival_date"),
        )
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("observation_ts").alias("first_ts"),
            F.max("observation_ts").alias("last_ts"),
        )
        .checkpoint(eager=True)
    )
    touched = [r[0] for r in arrived.select("event_date").distinct().collect()]
    if touched:
        # Each arrival day has its own folders, so other days' state stays as it is.
        overwrite_partitions(
            gather_partitions(arrived, "event_date", "arrival_date"), state_path, "event_date", "arrival_date"
        )
        current = spark.read.parquet(state_path).where(F.col("event_date").isin([_day(d) for d in touched]))
        stats = current.groupBy("event_date", "grid_cell_id").agg(
            F.count_distinct("device_id").alias("unique_devices"),
            F.sum("n").alias("total_signals"),
            F.min("first_ts").alias("first_seen"),
            F.max("last_ts").alias("last_seen"),
        )
        overwrite_partitions(gather_partitions(stats, "event_date"), stats_path, "event_date")
    for d in todo:
        touch(spark, _arrival_marker(root, d))
    return todo


def read_event_stats(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, f"{root}/stats", EVENT_STATS_SCHEMA).select(*EVENT_STATS_COLUMNS)


# ---------------------------------------------------------------------------
# Runners


def run_daily_partition_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    signals = read_table(spark, tables_dir, "device_signals")
    out = output_dir(spark, "daily_cells")
    daily_partition_run(signals, out, DEFAULT_RUN_DATE)
    daily_partition_run(signals, out, DEFAULT_RUN_DATE)
    return read_day(spark, out, DEFAULT_RUN_DATE)


def run_daily_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    signals = read_table(spark, tables_dir, "device_signals")
    out = output_dir(spark, "daily_backfill")
    daily_backfill(signals, out)
    daily_backfill(signals, out)
    return read_backfill(spark, out)


def run_event_day_stats_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    signals = read_table(spark, tables_dir, "device_signals")
    root = output_dir(spark, "event_day_stats")
    days = arrival_days(signals)
    for start in range(0, len(days), 7):
        merge_arrival_days(signals, root, days[start : start + 7])
    merge_arrival_days(signals, root, days[:1])
    return read_event_stats(spark, root)
