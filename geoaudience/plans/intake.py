"""Taking in raw device positions: grid cells for usable reports, a quarantine for the rest, and implausible devices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoaudience.functions import geo
from geoaudience.operators.sequence import second_bucket
from geoaudience.session import output_dir
from geoaudience.sources.files import read_partitioned, write_partitioned
from geoaudience.sources.tables import read_table, replace_table

OBSERVATION_COLUMNS = ["device_id", "observation_ts", "observation_date", "grid_cell_id", "ip_address"]

# A step between two positions is a jump when it is longer and faster than this.
MIN_JUMP_M = 1_000.0
MAX_SPEED_M_S = 300.0


def rejection_reason() -> Column:
    """Why a position report is unusable (the first reason that applies), NULL when usable."""
    return F.when(F.col("ping_ts").isNull(), "no_time").when(~geo.is_position("lat", "lon"), "bad_position")


def observations(pings: DataFrame) -> DataFrame:
    """One observation per distinct usable report; reports that differ only in position stay apart."""
    usable = pings.where(rejection_reason().isNull()).select("device_id", "ping_ts", "lat", "lon", "ip_address").distinct()
    return usable.select(
        "device_id",
        F.col("ping_ts").alias("observation_ts"),
        F.to_date("ping_ts").alias("observation_date"),
        geo.cell_id("lat", "lon").alias("grid_cell_id"),
        "ip_address",
    )


def rejected(pings: DataFrame) -> DataFrame:
    """Unusable reports with all their columns and repeats, and the ``reason``."""
    return pings.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def ping_ingest(pings: DataFrame, out_dir: str) -> DataFrame:
    """Write observations in one folder per day and the quarantine; return the observations.

    Both outputs are replaced as a whole, so a run that stopped is simply repeated.
    """
    replace_table(rejected(pings), f"{out_dir}/quarantine")
    write_partitioned(observations(pings), f"{out_dir}/observations", "observation_date")
    spark = pings.sparkSession
    return read_partitioned(spark, f"{out_dir}/observations", OBSERVATION_COLUMNS, "observation_date", "date")


def _jump_m(start: Column, end: Column) -> Column:
    """Metres between two positions (``ts``, ``lat``, ``lon``) if nobody travels that fast, else NULL."""
    seconds = (end["ts"] - start["ts"]).cast("interval second").cast("decimal(18,6)").cast("double")
    distance = geo.haversine_m(start["lat"], start["lon"], end["lat"], end["lon"])
    return F.when((distance > MIN_JUMP_M) & (distance > seconds * MAX_SPEED_M_S), distance)


def impossible_travel(pings: DataFrame) -> DataFrame:
    """Devices with at least one jump: their positions, jumps, and the longest jump in metres.

    Steps are measured within each hour of a device, then between the last
    position of one hour and the first of the next that has any.  So a device
    id that holds a large share of all reports is spread over many tasks.
    """
    place = F.struct(F.col("ping_ts").alias("ts"), "lat", "lon")
    usable = pings.where(rejection_reason().isNull()).select(
        "device_id", F.floor(second_bucket(F.col("ping_ts")) / 3600).alias("hour"), place.alias("place")
    )
    before = F.lag("place").over(Window.partitionBy("device_id", "hour").orderBy("place"))
    steps = usable.withColumn("before", before).withColumn("jump_m", _jump_m(F.col("before"), F.col("place")))
    hours = steps.groupBy("device_id", "hour").agg(
        # Repeated reports follow each other and count once.
        F.count_if(~F.col("place").eqNullSafe(F.col("before"))).alias("positions"),
        F.count("jump_m").alias("jumps"),
        F.max("jump_m").alias("longest_m"),
        F.min("place").alias("first"),
        F.max("place").alias("last"),
    )
    last_hour = F.lag("last").over(Window.partitionBy("device_id").orderBy("hour"))
    joined = hours.withColumn("last_hour", last_hour).withColumn("jump_m", _jump_m(F.col("last_hour"), F.col("first")))
    return (
        joined.groupBy("device_id")
        .agg(
            F.sum("positions").alias("positions"),
            (F.sum("jumps") + F.count("jump_m")).alias("jumps"),
            F.max(F.greatest("longest_m", "jump_m")).alias("longest_jump_m"),
        )
        .where(F.col("jumps") > 0)
    )


def run_impossible_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impossible_travel(read_table(spark, tables_dir, "device_pings"))


def run_ping_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ping_ingest(read_table(spark, tables_dir, "device_pings"), output_dir(spark, "ping_ingest"))
