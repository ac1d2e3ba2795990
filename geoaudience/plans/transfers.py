"""Bulk transfer and export jobs.

* :func:`daily_observation_counts` stages one day's counts as a gzipped TSV,
  replaces a typed target table and loads the file by position, skipping bad
  rows, then clears its own stage.
* The export jobs write gzipped CSV or TSV with the rules of
  :mod:`geoaudience.sources.files` and read the files back, so each run is a
  checked round trip.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoaudience.plans.signals import SIGNAL_COLUMNS
from geoaudience.session import output_dir
from geoaudience.sources.catalog import create_table_as
from geoaudience.sources.files import (
    Field,
    delete_own_output,
    export_csv_single,
    export_tsv_chunked,
    export_tsv_plain,
    gather_partitions,
    load_delimited,
    overwrite_partitions,
    read_csv,
    read_partitioned,
    read_tsv,
    schema_of,
    write_partitioned,
)
from geoaudience.sources.tables import read_table

# Typed target of the daily transfer, bound by position.
TRANSFER_FIELDS = [
    Field("device_id", "string", 100),
    Field("campaign_id", "int"),
    Field("event_date", "date"),
    Field("metadata", "string", 50),
    Field("record_count", "int"),
]
DEFAULT_EVENT_DATE = "2024-03-15"


def observation_counts(signals: DataFrame, event_date=DEFAULT_EVENT_DATE) -> DataFrame:
    """Rows per device, campaign, arrival date and source for one day (NULLs form groups)."""
    return (
        signals.where(F.col("observation_date") == F.lit(str(event_date)).cast("date"))
        .groupBy("device_id", "campaign_id", "observation_date", "source_type")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def daily_observation_counts(
    signals: DataFrame,
    stage_root: str,
    table_name: str,
    table_location: str,
    event_date=DEFAULT_EVENT_DATE,
) -> DataFrame:
    """The whole transfer job; returns the loaded table.

    Stages the counts as one gzipped headerless TSV under a fresh stage path,
    replaces the target with the typed empty table, loads the staged file
    clustered by device id, and clears the stage.  Bad rows are kept with a
    reason beside the table, in ``<table_location>_rejected``.
    """
    spark = signals.sparkSession
    stage = f"{stage_root.rstrip('/')}/transfer_{int(time.time())}_{uuid.uuid4().hex[:8]}"
    export_tsv_plain(observation_counts(signals, event_date), stage, single_file=True)
    empty = spark.createDataFrame([], schema_of(TRANSFER_FIELDS))
    create_table_as(empty, table_name, table_location, replace=True)
    accepted, rejected = load_delimited(spark, stage, TRANSFER_FIELDS)
    rejected.write.mode("overwrite").parquet(f"{table_location.rstrip('/')}_rejected")
    clustered = ["device_id", "campaign_id", "event_date", "metadata"]
    accepted.repartitionByRange(*clustered).sortWithinPartitions(*clustered).write.insertInto(table_name)
    delete_own_output(spark, stage)
    return spark.table(table_name)


# Columns of the segment audience export.
AUDIENCE_EXPORT_FIELDS = [
    Field("device_id", "string"),
    Field("segment", "string"),
    Field("region", "string"),
    Field("score", "double"),
    Field("export_date", "date"),
]


def audience_export(segments: DataFrame) -> DataFrame:
    """The segment audience as exported: one row per segment row."""
    return segments.select("device_id", "segment", "region", "score", F.col("week_start").alias("export_date"))


def export_audience_csv(segments: DataFrame, root: str, export_date=None) -> DataFrame:
    """One gzipped CSV of the audience under ``root/export_date=...``; returns it read back."""
    spark = segments.sparkSession
    day = export_date or dt.date.today().isoformat()
    folder = f"{root.rstrip('/')}/export_date={day}"
    path = export_csv_single(audience_export(segments), folder)
    return read_csv(spark, path, schema_of(AUDIENCE_EXPORT_FIELDS))


# ---------------------------------------------------------------------------
# Runners


def run_daily_observation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = output_dir(spark, "daily_observations")
    return daily_observation_counts(
        read_table(spark, tables_dir, "device_signals"), f"{out}/stage", "daily_observations", f"{out}/daily_observations"
    )


def run_export_audience_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_audience_csv(read_table(spark, tables_dir, "device_segments"), output_dir(spark, "audience_csv"))


def run_export_tsv_chunked(spark: SparkSession, tables_dir: str) -> DataFrame:
    signals = read_table(spark, tables_dir, "device_signals")
    target = output_dir(spark, "signals_tsv")
    export_tsv_chunked(signals, target, lines=1_000_000)
    return read_tsv(spark, target, signals.schema, header=True)


def run_export_tsv_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    impressions = read_table(spark, tables_dir, "impressions")
    target = output_dir(spark, "impressions_tsv")
    export_tsv_plain(impressions, target)
    return read_tsv(spark, target, impressions.schema, header=False)


def run_write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    signals = read_table(spark, tables_dir, "device_signals")
    path = output_dir(spark, "signals_by_date")
    write_partitioned(signals, path, "observation_date")
    write_partitioned(signals, path, "observation_date")
    return read_partitioned(spark, path, SIGNAL_COLUMNS, "observation_date", "date")


# Arrival dates rewritten without exact repeats by the partition-replacement example.
REPLACED_DATES = ("2024-03-10", "2024-03-11", "2024-03-12")


def run_overwrite_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    signals = read_table(spark, tables_dir, "device_signals")
    path = output_dir(spark, "signals_by_date")
    write_partitioned(signals, path, "observation_date")
    days = [F.lit(d).cast("date") for d in REPLACED_DATES]
    replacement = signals.where(F.col("observation_date").isin(days)).dropDuplicates()
    overwrite_partitions(gather_partitions(replacement, "observation_date"), path, "observation_date")
    return read_partitioned(spark, path, SIGNAL_COLUMNS, "observation_date", "date")
