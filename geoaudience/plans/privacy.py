"""Erasing the data of devices that opted out, and publishing presence without showing anyone.

A device opts out by a row of the suppression segment, in any week.  All its
rows leave the device tables, except those opt-out rows, which stay as the
record of its wish.  The tables that remain are published together with the
receipt, so readers never see some of them erased and others not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoaudience.functions import geo
from geoaudience.operators.joins import broadcast_if_small
from geoaudience.plans.campaigns import SUPPRESSED_SEGMENT, suppression_list
from geoaudience.session import output_dir
from geoaudience.sources.releases import live_table, publish_release
from geoaudience.sources.tables import read_table, replace_table, stored

DEVICE_TABLES = ("device_signals", "device_pings", "impressions", "store_visits", "device_segments")
# Fewest devices that a cell of a published map may show.
MIN_DEVICES_SHOWN = 10


def _erasable(name: str) -> Column:
    """Which rows of table ``name`` may be erased at all."""
    if name != "device_segments":
        return F.lit(True)
    return ~F.col("segment").eqNullSafe(SUPPRESSED_SEGMENT)


def remaining_rows(name: str, table: DataFrame, opted_out: DataFrame) -> DataFrame:
    """Table ``name`` without what has to be erased; rows without a device id stay."""
    erasable = table.where(_erasable(name)).join(opted_out, "device_id", "left_anti").select(*table.columns)
    return erasable if name != "device_segments" else erasable.unionByName(table.where(~_erasable(name)))


def erasure_receipt(tables: dict[str, DataFrame], opted_out: DataFrame) -> DataFrame:
    """Erased rows per table and device: ``(table_name, device_id, erased_rows)``."""
    receipt = None
    for name, table in tables.items():
        erased = table.where(_erasable(name)).join(opted_out, "device_id", "left_semi").groupBy("device_id").count()
        part = erased.select(F.lit(name).alias("table_name"), "device_id", F.col("count").alias("erased_rows"))
        receipt = part if receipt is None else receipt.unionByName(part)
    return receipt


def device_erasure(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Erase opted-out devices from the device tables and return the receipt.

    ``tables`` holds the tables to start from; once a run has published under
    ``root``, the tables published last are taken instead, so a second run
    erases nothing unless more devices opt out.
    """
    spark = tables["device_segments"].sparkSession
    live = {}
    for name, given in tables.items():
        published = live_table(spark, root, name)
        live[name] = given if published is None else published
    segments = live["device_segments"]
    distinct = stored(suppression_list(segments).where(F.col("device_id").isNotNull()).distinct(), "opted_out_devices")
    opted_out = broadcast_if_small(distinct)
    remaining = {name: remaining_rows(name, table, opted_out) for name, table in live.items()}
    receipt = {"erasure_receipt": erasure_receipt(live, opted_out)}
    return publish_release(spark, root, remaining | receipt)["erasure_receipt"]


def anonymous_presence_map(signals: DataFrame, out_dir: str, min_devices: int = MIN_DEVICES_SHOWN) -> DataFrame:
    """Publish how many devices were seen per cell, in cells as fine as ``min_devices`` allows.

    Cells with enough devices are published and their signals used up; the
    others are counted anew in the next coarser grid.  What is too rare even
    for cells of one degree is not published.  Each grid works on the distinct
    devices and cells that the finer one left, stored in between.
    """
    last = 180 * geo.scale(geo.DEFAULT_ACCURACY) * 360 * geo.scale(geo.DEFAULT_ACCURACY) - 1
    left = signals.where(F.col("grid_cell_id").between(1, last)).select("device_id", "grid_cell_id")
    published = None
    for accuracy in range(geo.DEFAULT_ACCURACY, -1, -1):
        if published is not None:
            left = left.withColumn("grid_cell_id", geo.coarser_cell("grid_cell_id", accuracy + 1, accuracy))
        left = stored(left.distinct(), f"presence_{accuracy}")
        counts = left.groupBy("grid_cell_id").agg(F.count("*").alias("devices")).where(F.col("devices") >= min_devices)
        shown = counts.select(F.lit(accuracy).alias("accuracy"), "grid_cell_id", "devices")
        published = shown if published is None else published.unionByName(shown)
        left = left.join(counts, "grid_cell_id", "left_anti")
    return replace_table(published, f"{out_dir}/presence_map")


def run_anonymous_presence_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anonymous_presence_map(read_table(spark, tables_dir, "device_signals"), output_dir(spark, "presence_map"))


def run_device_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = {name: read_table(spark, tables_dir, name) for name in DEVICE_TABLES}
    return device_erasure(tables, output_dir(spark, "device_erasure"))
