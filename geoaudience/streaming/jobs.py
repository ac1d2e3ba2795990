"""Streaming versions of the cell statistics, first visits, impression counts and quarantine.

Every query reads its table as an append-only file stream with an explicit
schema and keeps its state in its checkpoint, so it can stop and restart
without losing or double-counting rows.  Grouping is by arrival date (or the
impression date), so no row is ever too late and no watermark drops data.

Exact distinct devices per key are kept without holding a key's device set in
one state value.  A deduplicating stream keeps one state entry per
(key, device) -- spread over all state partitions like any other key -- and
appends each pair the first time it is seen to a file sink; a second stream
counts those pairs per key.  The additive figures (rows, channel counts,
first and last time) are a third, ordinary streaming aggregation.  The two
keyed outputs are joined when read.  All of it runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from geoaudience.plans.delivery import (
    DEFAULT_END,
    DEFAULT_START,
    MATCH_COLUMNS,
    geofences,
    join_geofences,
    visit_signals,
)
from geoaudience.plans.signals import SIGNAL_COLUMNS, quarantine_reason
from geoaudience.session import new_run_dir
from geoaudience.sources.files import path_exists
from geoaudience.sources.tables import read_table, replace_table, table_path
from geoaudience.streaming.sinks import keyed_update_sink, read_latest


def table_glob(root: str, name: str) -> str:
    """A glob matching table ``name``'s stored file or folder, and files later added beside it."""
    return table_path(root, name) + "*"


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """An append-only stream of the Parquet files matched by ``path`` (a folder or a glob).

    New files that match are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------------------
# Exact distinct counts per key, as two chained streams


def start_distinct_pairs(
    stream: DataFrame, keys: list[str], value: str, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each (keys, value) pair once, the first time it arrives; NULL values are skipped."""
    pairs = stream.where(F.col(value).isNotNull()).select(*keys, value).dropDuplicates()
    writer = pairs.writeStream.format("parquet").option("path", out).outputMode("append")
    return _run(writer, checkpoint, available_now)


def start_pair_counts(
    spark: SparkSession,
    pairs_path: str,
    pairs_schema: StructType,
    keys: list[str],
    out: str,
    checkpoint: str,
    name: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Count the distinct pairs written by :func:`start_distinct_pairs` per key (update sink)."""
    counts = file_stream(spark, pairs_path, pairs_schema).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    writer = counts.writeStream.outputMode("update").foreachBatch(keyed_update_sink(out))
    return _run(writer, checkpoint, available_now)


def read_keyed_stats(
    spark: SparkSession,
    root: str,
    keys: list[str],
    total_columns: list[str],
    distinct_name: str,
    columns: list[str],
) -> DataFrame:
    """Current totals joined with current distinct counts (0 where a key has none)."""
    totals = read_latest(spark, f"{root}/totals", keys, [*keys, *total_columns])
    if path_exists(spark, f"{root}/distinct"):
        counts = read_latest(spark, f"{root}/distinct", keys, [*keys, distinct_name])
    else:
        # No value to count has arrived yet.
        counts = totals.select(*keys, F.lit(0).cast("long").alias(distinct_name)).where(F.lit(False))
    key = F.struct(*keys).alias("__k")
    joined = totals.select(key, *total_columns).join(counts.select(key, distinct_name), "__k", "left")
    return joined.select(
        *[F.col(f"__k.{k}").alias(k) for k in keys],
        F.coalesce(F.col(distinct_name), F.lit(0)).alias(distinct_name),
        *total_columns,
    ).select(*columns)


def _start_keyed_stats(
    stream: DataFrame,
    keys: list[str],
    totals: list,
    distinct_value: str,
    distinct_name: str,
    root: str,
    checkpoint_root: str,
    available_now: bool,
) -> list[StreamingQuery]:
    """Totals per key, distinct pairs, and the pair counts that read the pairs as a stream.

    With ``available_now`` the pair counts start after the pairs query has
    drained its input; otherwise all three run continuously side by side.
    """
    spark = stream.sparkSession
    totals_query = _run(
        stream.groupBy(*keys)
        .agg(*totals)
        .writeStream.outputMode("update")
        .foreachBatch(keyed_update_sink(f"{root}/totals")),
        f"{checkpoint_root}/totals",
        available_now,
    )
    pairs_query = start_distinct_pairs(
        stream, keys, distinct_value, f"{root}/pairs", f"{checkpoint_root}/pairs", available_now
    )
    if available_now:
        pairs_query.awaitTermination()
    counts_query = start_pair_counts(
        spark,
        f"{root}/pairs",
        stream.select(*keys, distinct_value).schema,
        keys,
        f"{root}/distinct",
        f"{checkpoint_root}/distinct",
        distinct_name,
        available_now,
    )
    return [totals_query, pairs_query, counts_query]


# ---------------------------------------------------------------------------
# Cell statistics per arrival day

CELL_KEYS = ["observation_date", "grid_cell_id"]
CELL_TOTALS = ["total_signals", "first_seen", "last_seen"]
CELL_COLUMNS = [*CELL_KEYS, "unique_devices", *CELL_TOTALS]


def start_cell_stats(
    signals: DataFrame, root: str, checkpoint_root: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Per arrival day and cell: distinct devices, signals, first and last time."""
    totals = [
        F.count(F.lit(1)).alias("total_signals"),
        F.min("observation_ts").alias("first_seen"),
        F.max("observation_ts").alias("last_seen"),
    ]
    return _start_keyed_stats(
        signals, CELL_KEYS, totals, "device_id", "unique_devices", root, checkpoint_root, available_now
    )


def read_cell_stats(spark: SparkSession, root: str) -> DataFrame:
    return read_keyed_stats(spark, root, CELL_KEYS, CELL_TOTALS, "unique_devices", CELL_COLUMNS)


# ---------------------------------------------------------------------------
# Impression counts

IMPRESSION_KEYS = ["campaign_id", "impression_date"]
IMPRESSION_TOTALS = ["impressions", "mobile_count", "desktop_count"]
IMPRESSION_COLUMNS = [*IMPRESSION_KEYS, "impressions", "unique_devices", "mobile_count", "desktop_count"]


def start_impression_counts(
    impressions: DataFrame, root: str, checkpoint_root: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Per campaign and day (all campaigns): rows, distinct devices, mobile and desktop rows."""
    totals = [
        F.count(F.lit(1)).alias("impressions"),
        F.count(F.when(F.col("channel") == "mobile", F.lit(1))).alias("mobile_count"),
        F.count(F.when(F.col("channel") == "desktop", F.lit(1))).alias("desktop_count"),
    ]
    return _start_keyed_stats(
        impressions, IMPRESSION_KEYS, totals, "device_id", "unique_devices", root, checkpoint_root, available_now
    )


def read_impression_counts(spark: SparkSession, root: str) -> DataFrame:
    return read_keyed_stats(spark, root, IMPRESSION_KEYS, IMPRESSION_TOTALS, "unique_devices", IMPRESSION_COLUMNS)


# ---------------------------------------------------------------------------
# First visits


VISIT_KEYS = ["device_id", "location_id"]


def first_visit_updates(signals: DataFrame, fences: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Earliest match per device and location, re-emitted when an earlier signal arrives."""
    matches = join_geofences(visit_signals(signals, start, end), fences)
    first = F.min(
        F.struct(
            F.col("observation_ts").isNull().alias("no_ts"),
            "observation_ts",
            "grid_cell_id",
            "location_name",
            "region_name",
            "proximity_tier",
        )
    ).alias("v")
    return matches.groupBy(*VISIT_KEYS).agg(first).select(
        "device_id",
        "v.observation_ts",
        "v.grid_cell_id",
        "location_id",
        "v.location_name",
        "v.region_name",
        "v.proximity_tier",
    )


def start_first_visits(
    signals: DataFrame, fences: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    updates = first_visit_updates(signals, fences)
    writer = updates.writeStream.outputMode("update").foreachBatch(keyed_update_sink(out))
    return _run(writer, checkpoint, available_now)


# ---------------------------------------------------------------------------
# Quarantine


def start_quarantine(
    signals: DataFrame, clean_out: str, quarantine_out: str, checkpoint_root: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Two exactly-once file sinks: deduplicated usable rows, and unusable rows with a reason."""
    reasoned = signals.withColumn("reason", quarantine_reason())
    clean = reasoned.where(F.col("reason").isNull()).select(*SIGNAL_COLUMNS).dropDuplicates()
    bad = reasoned.where(F.col("reason").isNotNull())
    return [
        _run(
            clean.writeStream.format("parquet").option("path", clean_out).outputMode("append"),
            f"{checkpoint_root}/clean",
            available_now,
        ),
        _run(
            bad.writeStream.format("parquet").option("path", quarantine_out).outputMode("append"),
            f"{checkpoint_root}/quarantine",
            available_now,
        ),
    ]


# ---------------------------------------------------------------------------
# Runners: stream the stored table to completion and return the final state.


def await_all(queries) -> None:
    for q in queries:
        q.awaitTermination()


def _signal_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    schema = read_table(spark, tables_dir, "device_signals").schema
    return file_stream(spark, table_glob(tables_dir, "device_signals"), schema)


def run_streaming_cell_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "streaming_cell_stats")
    await_all(start_cell_stats(_signal_stream(spark, tables_dir), f"{root}/out", f"{root}/checkpoint"))
    return read_cell_stats(spark, f"{root}/out")


def run_streaming_first_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "streaming_first_visits")
    # Stored once, so that a micro-batch reads the fences and does not build them again.
    fences = replace_table(geofences(read_table(spark, tables_dir, "target_locations")), f"{root}/fences")
    start_first_visits(
        _signal_stream(spark, tables_dir), fences, f"{root}/out", f"{root}/checkpoint"
    ).awaitTermination()
    return read_latest(spark, f"{root}/out", VISIT_KEYS, MATCH_COLUMNS)


def run_streaming_impression_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "streaming_impressions")
    schema = read_table(spark, tables_dir, "impressions").schema
    stream = file_stream(spark, table_glob(tables_dir, "impressions"), schema)
    await_all(start_impression_counts(stream, f"{root}/out", f"{root}/checkpoint"))
    return read_impression_counts(spark, f"{root}/out")


def run_streaming_signal_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "streaming_quarantine")
    await_all(
        start_quarantine(
            _signal_stream(spark, tables_dir), f"{root}/clean", f"{root}/quarantine", f"{root}/checkpoint"
        )
    )
    return spark.read.parquet(f"{root}/clean").select(*SIGNAL_COLUMNS)
