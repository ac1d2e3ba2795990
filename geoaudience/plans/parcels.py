"""Resolving grid cells and signals to the nearest land parcel.

Nearest-parcel search is a proximity join.  Each parcel is expanded to the
coarse (accuracy-3, about 111 m) cells its 100 m circle touches; each observed
fine cell looks up the coarse cell holding its centre.  Any parcel within
100 m of a centre is found this way, so an equi-join on the coarse id followed
by an exact distance filter returns every candidate and no all-pairs product
is ever formed.  The parcels of a coarse cell are one row, so the nearest one is
found while joining and candidates are neither sorted nor shuffled.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoaudience.functions import geo
from geoaudience.operators.geofence import expand_to_cells
from geoaudience.operators.joins import fits_broadcast
from geoaudience.sources.catalog import external_table
from geoaudience.sources.tables import read_table, table_path

# Default search radius from a cell centre to a parcel, in metres.
PARCEL_RADIUS_M = 100.0
# Accuracy of the coarse cells used to bucket parcels for the proximity join.
COARSE_ACCURACY = 3
# Signal source resolved to parcels (compared exactly).
RESOLVED_SOURCE = "primary"


def observed_cells(signals: DataFrame, accuracy: int = geo.DEFAULT_ACCURACY) -> DataFrame:
    """Distinct valid observed cell ids with their centres."""
    cells = signals.where(F.col("grid_cell_id").isNotNull()).select("grid_cell_id").distinct()
    center = geo.cell_center(F.col("grid_cell_id"), accuracy)
    return cells.select(
        "grid_cell_id", center["lat"].alias("center_lat"), center["lon"].alias("center_lon")
    ).where(F.col("center_lat").isNotNull())


def resolve_cells(
    cells: DataFrame,
    parcels: DataFrame,
    radius_m: float = PARCEL_RADIUS_M,
    coarse_accuracy: int = COARSE_ACCURACY,
) -> DataFrame:
    """Nearest parcel within ``radius_m`` of each cell centre (ties: lower parcel id).

    ``cells`` has grid_cell_id, center_lat and center_lon.  Cells without a
    parcel in range produce no row.
    """
    # Of parcels at one position the lowest id is the nearest to every cell.
    positions = parcels.groupBy("lat", "lon").agg(F.min("parcel_id").alias("parcel_id")).where(F.col("parcel_id").isNotNull())
    coverage = expand_to_cells(positions, radius_m=radius_m, accuracy=coarse_accuracy).select(
        F.col("grid_cell_id").alias("coarse_id"), "parcel_id", "lat", "lon"
    )
    near = coverage.groupBy("coarse_id").agg(F.collect_list(F.struct("lat", "lon", "parcel_id")).alias("near"))
    near = F.broadcast(near) if fits_broadcast(coverage) else near.hint("merge")
    probes = cells.withColumn(
        "coarse_id", geo.cell_id(F.col("center_lat"), F.col("center_lon"), coarse_accuracy)
    )

    def measured(parcel: Column) -> Column:
        distance = geo.haversine_m("center_lat", "center_lon", parcel["lat"], parcel["lon"])
        return F.struct(distance.alias("distance_m"), parcel["parcel_id"].alias("parcel_id"))

    nearest = probes.join(near, "coarse_id").select("grid_cell_id", F.array_min(F.transform("near", measured)).alias("best"))
    return nearest.where(F.col("best.distance_m") <= radius_m).select("grid_cell_id", "best.parcel_id", "best.distance_m")


def resolve_location(signals: DataFrame, parcels: DataFrame, radius_m: float = PARCEL_RADIUS_M) -> DataFrame:
    """Every observed cell resolved to its nearest parcel within ``radius_m``."""
    return resolve_cells(observed_cells(signals), parcels, radius_m)


def _resolved_signals(signals: DataFrame, parcels: DataFrame, source_type: str = RESOLVED_SOURCE) -> DataFrame:
    used = signals.where((F.col("source_type") == source_type) & F.col("grid_cell_id").isNotNull())
    resolution = resolve_location(used, parcels)
    primary = used.select("device_id", "observation_ts", "observation_date", "grid_cell_id")
    # The resolution ends in an aggregation, so adaptive execution measures it
    # and broadcasts it at run time when it is small.
    return primary.join(resolution, "grid_cell_id")


def signal_parcel_resolution(signals: DataFrame, parcels: DataFrame) -> DataFrame:
    """Every primary signal whose cell resolves to a parcel, with that parcel and distance."""
    return _resolved_signals(signals, parcels).select(
        "device_id", "observation_ts", "grid_cell_id", "parcel_id", "distance_m"
    )


def signal_parcels(signals: DataFrame, parcels: DataFrame, limit: int = 100) -> DataFrame:
    """Any ``limit`` resolved primary signals: a lookup sample, not a report."""
    return (
        _resolved_signals(signals, parcels)
        .select("device_id", "observation_ts", "parcel_id", "distance_m")
        .limit(limit)
    )


def parcel_device_counts(signals: DataFrame, parcels: DataFrame) -> DataFrame:
    """Distinct devices, signals and first/last time per parcel with resolved signals."""
    return (
        _resolved_signals(signals, parcels)
        .groupBy("parcel_id")
        .agg(
            F.count_distinct("device_id").alias("devices"),
            F.count(F.lit(1)).alias("signals"),
            F.min("observation_ts").alias("first_seen"),
            F.max("observation_ts").alias("last_seen"),
        )
    )


def device_households(signals: DataFrame, parcels: DataFrame) -> DataFrame:
    """Devices linked to the households owning the parcels their signals resolve to."""
    owners = parcels.where(F.col("household_id").isNotNull()).select("parcel_id", "household_id")
    linked = _resolved_signals(signals, parcels).join(owners, "parcel_id")
    return linked.groupBy("device_id", "household_id").agg(
        F.count(F.lit(1)).alias("signals"),
        # Sets of a household's parcels and of days stay small, and unlike two
        # distinct counts they do not multiply the rows.
        F.size(F.collect_set("parcel_id")).cast("long").alias("parcels"),
        F.size(F.collect_set("observation_date")).cast("long").alias("days"),
    )


# Evidence a device needs before it counts as a member of a household audience.
MIN_MEMBER_SIGNALS = 2
MIN_MEMBER_DAYS = 1


def household_audience(
    signals: DataFrame,
    parcels: DataFrame,
    min_signals: int = MIN_MEMBER_SIGNALS,
    min_days: int = MIN_MEMBER_DAYS,
) -> DataFrame:
    """Households reached through their devices, for household-level targeting.

    A device counts for a household when at least ``min_signals`` of its
    signals on at least ``min_days`` distinct days resolve to the household's
    parcels.  One row per household with at least one such device.
    """
    members = device_households(signals, parcels).where(
        (F.col("signals") >= min_signals) & (F.col("days") >= min_days)
    )
    return members.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("devices"),
        F.sum("signals").cast("long").alias("signals"),
        F.max("days").alias("max_device_days"),
    )


# Declared schema of the signal table when it is registered in the catalog.
SIGNAL_TABLE_DDL = (
    "device_id STRING, observation_ts TIMESTAMP_NTZ, observation_date DATE, grid_cell_id BIGINT, "
    "source_type STRING, ip_address STRING, campaign_id BIGINT"
)
SIGNAL_TABLE_NAME = "device_observations"


def observation_table_name(location: str, prefix: str = SIGNAL_TABLE_NAME) -> str:
    """A catalog name tied to one file location, so two locations never share a declaration."""
    return f"{prefix}_{hashlib.sha1(location.encode('utf-8')).hexdigest()[:10]}"


def register_observation_table(spark: SparkSession, location: str, name: str | None = None) -> DataFrame:
    """Declare the signal table over existing Parquet files (no-op if it exists)."""
    return external_table(spark, name or observation_table_name(location), SIGNAL_TABLE_DDL, location)


# ---------------------------------------------------------------------------
# Runners


def _inputs(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "device_signals"), read_table(spark, tables_dir, "parcels")


def run_resolve_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_location(*_inputs(spark, tables_dir))


def run_signal_parcel_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signal_parcel_resolution(*_inputs(spark, tables_dir))


def run_signal_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    signals = register_observation_table(spark, table_path(tables_dir, "device_signals"))
    return signal_parcels(signals, read_table(spark, tables_dir, "parcels"))


def run_parcel_device_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parcel_device_counts(*_inputs(spark, tables_dir))


def run_device_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_households(*_inputs(spark, tables_dir))


def run_household_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return household_audience(*_inputs(spark, tables_dir))


def run_register_observation_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    location = table_path(tables_dir, "device_signals")
    register_observation_table(spark, location)
    return register_observation_table(spark, location)
