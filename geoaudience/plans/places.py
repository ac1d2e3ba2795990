"""Recurring places of devices: density clusters of the cells they were seen in.

Signals are counted in zones of about 110 m.  A zone is a core when it and its
neighbours hold enough signals of the device on enough days; touching cores are
one place, and a zone beside cores belongs to the densest.  A device with very
many signals is reduced to its zones first, and its places grow by the same
joins as everyone's, so it never fills one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoaudience.functions import geo
from geoaudience.operators.components import connected_components
from geoaudience.operators.dealing import work_by
from geoaudience.plans.delivery import ZONE_ACCURACY
from geoaudience.sources.tables import read_table, stored

# Signals and different days that a zone and its neighbours need to be a core.
CORE_SIGNALS = 3
CORE_DAYS = 2
# Hours, from the first to before the second, that count as night.
NIGHT = (21, 7)

_SIDE = 360 * geo.scale(ZONE_ACCURACY)


def _around(zone: str) -> Column:
    """The zone and the eight around it; columns wrap at the antimeridian."""
    row, col = F.call_function("div", F.col(zone), F.lit(_SIDE)), F.pmod(F.col(zone), F.lit(_SIDE))
    return F.array(*[(row + r) * _SIDE + F.pmod(col + c, F.lit(_SIDE)) for r in (-1, 0, 1) for c in (-1, 0, 1)])


def zone_places(seen: DataFrame, core_signals: int, core_days: int) -> DataFrame:
    """``(device_id, zone_id, place)`` of all zones that belong to a place.

    ``seen`` has the ``signals`` per device, zone and day, in one or more rows.
    """
    key = ["device_id", "zone_id"]

    def dense(some: DataFrame) -> DataFrame:
        spread = some.select("device_id", "zone_id", F.explode(_around("zone_id")).alias("near"), "day", "signals")
        return (
            spread.groupBy("device_id", F.col("near").alias("zone_id"), "day")
            .agg(F.sum("signals").alias("signals"), F.max((F.col("near") == F.col("zone_id")).cast("int")).alias("own"))
            .groupBy(*key)
            .agg(F.sum("signals").alias("density"), F.count("*").alias("days"), F.max("own").alias("own"))
            .where("own = 1")
        )

    # Each zone spreads to nine; dealt by device, those rows are summed where they arise.
    density = work_by(
        seen, "device_id", dense, lambda busy: dense(busy.groupBy(*key, "day").agg(F.sum("signals").alias("signals")))
    )
    zones = stored(density.select(*key, "density", ((F.col("density") >= core_signals) & (F.col("days") >= core_days)).alias("core")), "zones")
    cores = zones.where("core").select("device_id", F.explode(_around("zone_id")).alias("zone_id"), F.col("zone_id").alias("of"), "density")
    # What each zone touches: cores link with all cores, others with the densest one.
    touched = zones.drop("density").join(cores, key)
    best = F.max_by("of", F.struct("density", -F.col("of")))
    sides = touched.where("NOT core").groupBy(*key).agg(best.alias("of")).unionByName(touched.where("core").select(*key, "of"))
    node = [F.struct("device_id", F.col(z).alias("zone_id")).alias(name) for z, name in (("zone_id", "src"), ("of", "dst"))]
    places = connected_components(sides.select(*node), nodes=zones.where("core").select(F.struct(*key).alias("node")))
    return places.select("node.device_id", "node.zone_id", F.col("root.zone_id").alias("place"))


def device_places(signals: DataFrame, core_signals: int = CORE_SIGNALS, core_days: int = CORE_DAYS) -> DataFrame:
    """The places each device comes back to, the most visited first.

    Returns ``(device_id, place_rank, lat, lon, signals, days, night_share,
    kind)``.  The position is the mean of the signals' cell centres.  ``kind``
    is ``home`` for the place with most signals at night, if it has any,
    ``work`` for the one with most by day among the others, else ``other``.
    Signals without a time or a valid cell are ignored, and repeated signals
    count once.
    """
    hour, zone = F.hour("observation_ts"), geo.coarser_cell("grid_cell_id", geo.DEFAULT_ACCURACY, ZONE_ACCURACY)
    timed = signals.where(F.col("observation_ts").isNotNull() & F.col("device_id").isNotNull() & zone.isNotNull())
    night = (hour >= NIGHT[0]) | (hour < NIGHT[1])
    cells = stored(
        work_by(
            timed.select("device_id", "observation_ts", "grid_cell_id"),
            "device_id",
            lambda some: some.distinct()
            .groupBy("device_id", "grid_cell_id", F.to_date("observation_ts").alias("day"))
            .agg(F.count("*").alias("signals"), F.count_if(night).alias("nights")),
        ).withColumn("zone_id", zone),
        "device_cells",
    )
    places = zone_places(cells.select("device_id", "zone_id", "day", "signals"), core_signals, core_days)
    # Columns are taken on the side of the place's own zone, so that means hold across the antimeridian.
    row, col = geo.cell_row_col_near("grid_cell_id", geo.cell_center("place", ZONE_ACCURACY)["lon"])
    s, weight = float(geo.scale(geo.DEFAULT_ACCURACY)), F.col("signals")
    daily = cells.join(places, ["device_id", "zone_id"]).groupBy("device_id", "place", "day").agg(
        F.sum("signals").alias("signals"), F.sum("nights").alias("nights"),
        F.sum((row + 0.5) * weight).alias("rows"), F.sum((col + 0.5) * weight).alias("cols"),
    )
    total = daily.groupBy("device_id", "place").agg(
        F.count("*").alias("days"), *(F.sum(c).alias(c) for c in ("signals", "nights", "rows", "cols"))
    )
    device = Window.partitionBy("device_id")
    by_day = F.col("signals") - F.col("nights")
    home = (F.col("nights") > 0) & (F.row_number().over(device.orderBy(F.desc("nights"), "place")) == 1)
    ranked = total.withColumn("home", home).withColumn("work_rank", F.row_number().over(device.orderBy("home", by_day.desc(), "place")))
    kind = F.when(F.col("home"), "home").when((F.col("work_rank") == 1) & (by_day > 0), "work").otherwise("other")
    lon = F.col("cols") / weight / s
    return ranked.select(
        "device_id",
        F.row_number().over(device.orderBy(F.desc("signals"), "place")).alias("place_rank"),
        (F.col("rows") / weight / s).alias("lat"),
        F.when(lon >= 180, lon - 360).when(lon < -180, lon + 360).otherwise(lon).alias("lon"),
        "signals",
        "days",
        (F.col("nights") / weight).alias("night_share"),
        kind.alias("kind"),
    )


def run_device_home_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_places(read_table(spark, tables_dir, "device_signals"))
