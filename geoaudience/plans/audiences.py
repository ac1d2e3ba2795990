"""Audiences built from visits: who shares an address with visitors, who comes and goes, who comes back.

Groups are never paired up: devices meet visitors through the addresses they
use, and campaigns meet regions through one row per campaign and device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoaudience.functions.network import is_ipv4
from geoaudience.plans.campaigns import suppression_list
from geoaudience.plans.delivery import campaign_audience, first_visits, geofences, join_geofences, visit_signals
from geoaudience.plans.graphs import ZEROED_DEVICE_ID
from geoaudience.session import output_dir
from geoaudience.sources.files import path_exists
from geoaudience.sources.tables import read_table, replace_table, stored

# The two delivery windows compared by default, both ends included.
EARLIER_WINDOW = ("2024-03-01", "2024-03-31")
LATER_WINDOW = ("2024-04-01", "2024-04-30")


def ip_matched_audience(signals: DataFrame, pings: DataFrame, visits: DataFrame) -> DataFrame:
    """Devices without a visit that use an IPv4 address of a visiting device.

    ``shared_addresses`` counts those addresses.  A device uses every valid
    address it was seen with in ``signals`` or ``pings``.  The zeroed
    advertising id stands for many devices and takes no part.
    """
    seen = signals.select("device_id", "ip_address").unionByName(pings.select("device_id", "ip_address"))
    uses = stored(
        seen.where((F.col("device_id") != ZEROED_DEVICE_ID) & is_ipv4("ip_address")).distinct(), "device_addresses"
    )
    visitors = stored(visits.select("device_id").distinct(), "visiting_devices")
    visited_from = uses.join(visitors, "device_id", "left_semi").select("ip_address").distinct()
    return (
        uses.join(visitors, "device_id", "left_anti")
        .join(visited_from, "ip_address", "left_semi")
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("shared_addresses"))
    )


def publish_audience(audience: DataFrame, folder: str) -> DataFrame:
    """Replace the audience table in ``folder``, keeping the one before as ``previous_audience``."""
    spark, current = audience.sparkSession, f"{folder}/audience"
    if path_exists(spark, current):
        replace_table(spark.read.parquet(current), f"{folder}/previous_audience")
    return replace_table(audience, current)


def audience_delta(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Devices that are in only one of two audiences, per source: ``left`` or ``entered``."""
    both = earlier.withColumn("change", F.lit("left")).unionByName(later.withColumn("change", F.lit("entered")))
    return (
        both.where(F.col("device_id").isNotNull())
        .groupBy("source", "device_id")
        .agg(F.min("change").alias("change"), F.max("change").alias("__other"))
        .where(F.col("change") == F.col("__other"))
        .drop("__other")
    )


def visitor_retention(signals: DataFrame, fences: DataFrame) -> DataFrame:
    """How many of a location's visitors return, by week of their first visit and weeks since.

    The row with ``weeks_later`` 0 holds the size of the cohort.  Weeks start
    on Monday; signals without a time are ignored.
    """
    matches = join_geofences(visit_signals(signals), fences).where(F.col("observation_ts").isNotNull())
    # One small set of weeks per device and location.
    weeks = matches.groupBy("location_id", "device_id").agg(
        F.collect_set(F.trunc(F.to_date("observation_ts"), "week")).alias("weeks")
    )
    visited = weeks.select("location_id", F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    return visited.groupBy("location_id", "cohort_week", later).agg(F.count(F.lit(1)).alias("devices"))


def campaign_visit_lift(segments: DataFrame, impressions: DataFrame, store_visits: DataFrame) -> DataFrame:
    """Visit rates of devices that saw a campaign and of those that did not, per region.

    The population is every device with a region in ``segments`` that is not
    suppressed.  ``lift`` is NULL when no unexposed device visited.
    """
    population = (
        segments.where(F.col("device_id").isNotNull() & F.col("region").isNotNull())
        .select("device_id", "region")
        .distinct()
        .join(suppression_list(segments), "device_id", "left_anti")
    )
    seen = impressions.select("campaign_id", "device_id", F.lit(1).alias("exposed"), F.lit(0).alias("visited"))
    visits = store_visits.select("campaign_id", "device_id", F.lit(0).alias("exposed"), F.lit(1).alias("visited"))
    devices = (
        seen.unionByName(visits)
        .where(F.col("campaign_id").isNotNull() & F.col("device_id").isNotNull())
        .groupBy("campaign_id", "device_id")
        .agg(F.max("exposed").alias("exposed"), F.max("visited").alias("visited"))
    )
    counts = (
        devices.join(population, "device_id")
        .groupBy("campaign_id", "region")
        .agg(
            F.sum("exposed").alias("exposed_devices"),
            F.sum(F.col("exposed") * F.col("visited")).alias("exposed_visitors"),
            F.sum((1 - F.col("exposed")) * F.col("visited")).alias("unexposed_visitors"),
        )
        .where(F.col("exposed_devices") > 0)
    )
    sizes = population.groupBy("region").agg(F.count(F.lit(1)).alias("__size"))
    rates = (
        counts.join(sizes, "region")
        .withColumn("unexposed_devices", F.col("__size") - F.col("exposed_devices"))
        .withColumn("exposed_rate", F.try_divide("exposed_visitors", "exposed_devices"))
        .withColumn("unexposed_rate", F.try_divide("unexposed_visitors", "unexposed_devices"))
    )
    return rates.select(
        "campaign_id",
        "region",
        "exposed_devices",
        "exposed_visitors",
        "exposed_rate",
        "unexposed_devices",
        "unexposed_visitors",
        "unexposed_rate",
        F.try_divide("exposed_rate", "unexposed_rate").alias("lift"),
    )


# ---------------------------------------------------------------------------
# Runners


def run_ip_matched_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the table of IP-matched devices and return it."""
    signals = read_table(spark, tables_dir, "device_signals")
    visits = first_visits(signals, geofences(read_table(spark, tables_dir, "target_locations")))
    matched = ip_matched_audience(signals, read_table(spark, tables_dir, "device_pings"), visits)
    return replace_table(matched, output_dir(spark, "ip_matched_audience") + "/ip_matched_devices")


def run_audience_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the audience of two months, one after the other, and compare them."""
    signals, segments = (read_table(spark, tables_dir, n) for n in ("device_signals", "device_segments"))
    fences = stored(geofences(read_table(spark, tables_dir, "target_locations")), "geofences")
    folder = output_dir(spark, "audience_delta")
    for start, end in (EARLIER_WINDOW, LATER_WINDOW):
        weeks = segments.where(F.col("week_start").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        publish_audience(campaign_audience(first_visits(signals, fences, start, end), weeks), folder)
    return audience_delta(
        spark.read.parquet(f"{folder}/previous_audience"), spark.read.parquet(f"{folder}/audience")
    )


def run_visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitor_retention(
        read_table(spark, tables_dir, "device_signals"), geofences(read_table(spark, tables_dir, "target_locations"))
    )


def run_campaign_visit_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_visit_lift(
        read_table(spark, tables_dir, "device_segments"),
        read_table(spark, tables_dir, "impressions"),
        read_table(spark, tables_dir, "store_visits"),
    )
