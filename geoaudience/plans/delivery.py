"""Geofence delivery: which devices visited which stores, and who to target.

The job puts each eligible target location's circle into zones of the grid,
joins device signals to them on the zone (a spatial join expressed as an
equi-join, with the exact distance as its condition), keeps each device's first
visit per location, reports visits by region and store with subtotals, and
publishes the audience.

Scale notes
-----------
* A location takes about eight zones, so 100,000 locations still fit a
  broadcast, which is decided by their measured size.  More are broadcast by
  area, little more than one row each.  Beyond that the signals are first cut to
  the areas that hold a location (a broadcast semi-join) and then shuffled on the
  zone, with adaptive execution splitting hot zones.
* Where stores are dense a signal has many matches.  What is computed per device
  therefore shuffles the signals by device before they are matched, not the
  matches (:mod:`~geoaudience.operators.dealing`).
* First visits are an aggregation (``min`` of an ordered struct), so a device
  id that holds a third of all signals is reduced map-side before the shuffle.
* To number visits and find sessions, the signals of such a device are dealt by
  area, so these matches stay in place too.  Only where one area holds a large
  share of them are matches shuffled:
  :func:`~geoaudience.operators.sequence.number_within` splits a hot
  (device, location) group by second.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoaudience.functions import geo
from geoaudience.functions.text import trim_upper
from geoaudience.operators.dealing import work_by
from geoaudience.operators.geofence import expand_to_cells
from geoaudience.operators.joins import fits_broadcast
from geoaudience.operators.sequence import number_within, second_bucket
from geoaudience.session import output_dir
from geoaudience.sources.tables import read_table, replace_table, stored, write_clustered

# Location statuses that take part in delivery.
DELIVERY_STATUSES = (0, 2, 3, 5)
# The only signal source that counts as a visit (compared exactly).
VISIT_SOURCE = "primary"
# Default delivery window on the arrival date, both ends included.
DEFAULT_START = "2024-03-01"
DEFAULT_END = "2024-03-31"

MATCH_COLUMNS = [
    "device_id",
    "observation_ts",
    "grid_cell_id",
    "location_id",
    "location_name",
    "region_name",
    "proximity_tier",
]


def eligible_locations(locations: DataFrame, statuses=DELIVERY_STATUSES, list_ids=None) -> DataFrame:
    """Locations with a status in ``statuses`` (and a list in ``list_ids`` when given)."""
    eligible = locations.where(F.col("status").isin(list(statuses)))
    return eligible if list_ids is None else eligible.where(F.col("list_id").isin(list(list_ids)))


def geofence_cover(
    locations: DataFrame,
    statuses=DELIVERY_STATUSES,
    list_ids=None,
    radius_m: float = geo.DEFAULT_RADIUS_M,
    accuracy: int = geo.DEFAULT_ACCURACY,
    half_width: int | None = None,
) -> DataFrame:
    """One row per eligible location and grid cell its circle touches.

    A location is eligible when its status is in ``statuses`` (and its list in
    ``list_ids`` when given) and it has coordinates.  Names and cities are
    trimmed and upper-cased; ``proximity_tier`` grades the distance from the
    location to the cell centre.
    """
    eligible = eligible_locations(locations, statuses, list_ids)
    cells = expand_to_cells(eligible, radius_m=radius_m, accuracy=accuracy, half_width=half_width)
    full_address = F.concat(
        F.coalesce(F.col("address_1"), F.lit("")), F.lit(" "), F.coalesce(F.col("address_2"), F.lit(""))
    )
    return cells.select(
        "location_id",
        "grid_cell_id",
        "offset_lat",
        "offset_lon",
        "region_id",
        "list_id",
        trim_upper("location_name").alias("location_name"),
        "store_code",
        trim_upper(full_address).alias("full_address"),
        trim_upper("city").alias("city"),
        "state",
        "zip",
        "region_name",
        geo.proximity_tier(F.col("center_distance_m")).alias("proximity_tier"),
        F.lit(2).alias("visit_flag"),
    )


def visit_signals(signals: DataFrame, start=None, end=None, source_type: str = VISIT_SOURCE) -> DataFrame:
    """Signals of ``source_type`` (exact text) in the arrival-date window, with a cell."""
    cond = (F.col("source_type") == source_type) & F.col("grid_cell_id").isNotNull()
    if start is not None:
        cond = cond & (F.col("observation_date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("observation_date") <= F.lit(end).cast("date"))
    return signals.where(cond).select("device_id", "observation_ts", "grid_cell_id")


# Accuracy of the zones (about 110 m) on which signals and circles are joined.
ZONE_ACCURACY = 3
# Accuracy of the areas (about 1.1 km) used to drop far-away signals before a shuffle.
AREA_ACCURACY = 2


def geofences(
    locations: DataFrame,
    statuses=DELIVERY_STATUSES,
    list_ids=None,
    radius_m: float = geo.DEFAULT_RADIUS_M,
) -> DataFrame:
    """The circles of eligible locations: one row per location and zone a circle touches.

    About eight rows per location, where the cover has hundreds; whether a
    signal's cell touches the circle is decided in the join.
    """
    # A metre more than the radius, so that rounding never loses a zone.
    zones = expand_to_cells(
        eligible_locations(locations, statuses, list_ids), radius_m=radius_m + 1, accuracy=ZONE_ACCURACY
    )
    return zones.select(
        F.col("grid_cell_id").alias("zone_id"),
        "location_id",
        trim_upper("location_name").alias("location_name"),
        "region_name",
        "lat",
        "lon",
        F.lit(float(radius_m)).alias("radius_m"),
    )


def _reach(fences: DataFrame) -> float:
    return fences.agg(F.max("radius_m")).first()[0] or 0.0


def _own_fences(fences: DataFrame) -> DataFrame:
    """The same circles with one row each, for the zone that the location lies in."""
    row = F.least(geo.cell_row("lat", ZONE_ACCURACY), F.lit(90 * geo.scale(ZONE_ACCURACY) - 1))
    own_zone = geo.cell_id_from_rc(row, geo.cell_col("lon", ZONE_ACCURACY), ZONE_ACCURACY)
    return fences.where(F.col("zone_id") == own_zone)


def _fences_by_area(fences: DataFrame) -> DataFrame:
    """The same circles with one row per area they touch instead of one per zone."""
    reach = _reach(fences)
    own = _own_fences(fences).drop("zone_id")
    areas = expand_to_cells(own, radius_m=reach + 1, accuracy=AREA_ACCURACY)
    return areas.select(F.col("grid_cell_id").alias("area_id"), *own.columns)


def join_geofences(
    signals: DataFrame,
    fences: DataFrame,
    broadcast_rows: int | None = None,
    area_rows: int | None = None,
) -> DataFrame:
    """Every signal row paired with every location whose circle touches its cell.

    Fences of at most ``broadcast_rows`` rows (counted; default: the session's
    broadcast row cap, see :mod:`geoaudience.operators.joins`) are broadcast, by
    zone or, if those are too many, by area; the signals then stay where they are.
    More are joined by a shuffle on the zone; before it the signals are cut to
    the areas that hold a fence, broadcast only when they number at most
    ``area_rows``, so signals far from every location never leave their scan task.
    """
    key = "zone_id"
    zoned = signals.withColumn(key, geo.coarser_cell("grid_cell_id", geo.DEFAULT_ACCURACY, ZONE_ACCURACY))
    if fits_broadcast(fences, broadcast_rows):
        fences = F.broadcast(fences)
    elif fits_broadcast(by_area := _fences_by_area(fences), broadcast_rows):
        key, fences = "area_id", F.broadcast(by_area)
        zoned = signals.withColumn(key, geo.coarser_cell("grid_cell_id", geo.DEFAULT_ACCURACY, AREA_ACCURACY))
    else:
        area = geo.coarser_cell("zone_id", ZONE_ACCURACY, AREA_ACCURACY)
        areas = fences.select(area.alias("__area")).distinct()
        if fits_broadcast(areas, area_rows):
            zoned = zoned.withColumn("__area", area).join(F.broadcast(areas), "__area", "left_semi").drop("__area")
        fences = fences.hint("merge")
    return _touched(zoned.join(fences, key)).select(*MATCH_COLUMNS)


def _touched(pairs: DataFrame) -> DataFrame:
    """The pairs of a signal and a location whose circle touches the signal's cell, with their tier."""
    row, col = geo.cell_row_col_near("grid_cell_id", "lon")
    s = float(geo.scale(geo.DEFAULT_ACCURACY))
    center_distance = geo.haversine_m("lat", "lon", (row + 0.5) / F.lit(s), (col + 0.5) / F.lit(s))
    # A cell this many rows away is out of reach at any longitude; cheap to see before the distance is measured.
    rows_in_reach = F.col("radius_m") / (geo.EARTH_DIAMETER_M * math.pi / 360 / s) + 1
    return (
        pairs.where(F.abs(row + 0.5 - F.col("lat") * s) <= rows_in_reach)
        .where(geo.cell_rect_distance_m("lat", "lon", row, col) <= F.col("radius_m"))
        .withColumn("proximity_tier", geo.proximity_tier(center_distance))
    )


def _area(row, col):
    """An area by its row and column; around the poles, where columns are narrow, a whole row is one."""
    edge = 89 * geo.scale(AREA_ACCURACY)
    return geo.cell_id_from_rc(row, F.when(row.between(-edge, edge - 1), col).otherwise(0), AREA_ACCURACY)


def _areas_near(reach_m: float):
    """The areas within ``reach_m`` (at most 50 km) of a signal's cell, each once."""
    center = geo.cell_center("grid_cell_id")
    # The centre of a cell lies less than 10 m from its corners.
    n_lat, n_lon = geo.half_widths(center["lat"], F.lit(reach_m + 10), geo.DEFAULT_ACCURACY)
    # So close to a pole only whole rows are in reach.
    n_lon = F.when(F.abs(center["lat"]) < 89.5, n_lon).otherwise(0)
    row, col = geo.cell_row(center["lat"]), geo.cell_col(center["lon"])
    cells = geo.scale(geo.DEFAULT_ACCURACY) // geo.scale(AREA_ACCURACY)
    rows, cols = (
        F.sequence(F.floor((at - n) / cells), F.floor((at + n) / cells)) for at, n in ((row, n_lat), (col, n_lon))
    )
    return F.array_distinct(F.flatten(F.transform(rows, lambda r: F.transform(cols, lambda c: _area(r, c)))))


def matches_by_area(signals: DataFrame, fences: DataFrame, work, busy_work) -> DataFrame:
    """``work`` on the matches of devices with too many signals for one task.

    Each device's signals are dealt by the areas in whose locations' reach they
    are, before they are matched with the locations of that area alone.  So all
    matches of a device and a location arise in one place, and ``work`` gets the
    name of the column to keep them there.  ``busy_work`` is for an area with a
    large share of the signals, for locations too many to broadcast and for ids
    that stand for locations in several areas.
    """
    top = F.lit(90 * geo.scale(AREA_ACCURACY) - 1)
    area = _area(F.least(geo.cell_row("lat", AREA_ACCURACY), top), geo.cell_col("lon", AREA_ACCURACY))
    own = stored(_own_fences(fences).withColumn("area_id", area), "locations_by_area")
    reach = _reach(own)
    # An id that stands for locations in several areas would be worked on in parts.
    spans = own.groupBy("location_id").agg(F.min("area_id").alias("low"), F.max("area_id").alias("high"))
    if reach > 50_000 or not fits_broadcast(own) or not spans.where("low < high").isEmpty():
        return busy_work(join_geofences(signals, fences))
    near = (
        signals.withColumn("area_id", F.explode(_areas_near(reach)))
        .join(F.broadcast(own.select("area_id").distinct()), "area_id", "left_semi")
        .withColumn("place", F.struct("device_id", "area_id"))
    )

    def matches(some: DataFrame) -> DataFrame:
        return _touched(some.join(F.broadcast(own), "area_id")).select(*MATCH_COLUMNS, "place")

    return work_by(
        near,
        "place",
        lambda some: work(matches(some), "place").drop("place"),
        lambda busy: busy_work(matches(busy).drop("place")),
    )


def matches_by_device(signals: DataFrame, fences: DataFrame, work, busy_work=None, in_order: bool = False) -> DataFrame:
    """``work`` on the matches of all signals, dealt by device before they are matched.

    ``in_order`` is that of :func:`~geoaudience.operators.dealing.work_by`.  With
    ``busy_work`` the signals of busy devices go through :func:`matches_by_area`;
    without it ``work`` has to spread their matches itself.
    Signals in zones without a fence are dropped first if the zones fit a broadcast.
    """
    zones = fences.select("zone_id").distinct()
    if fits_broadcast(zones):
        zone = geo.coarser_cell("grid_cell_id", geo.DEFAULT_ACCURACY, ZONE_ACCURACY)
        signals = signals.withColumn("zone_id", zone).join(F.broadcast(zones), "zone_id", "left_semi").drop("zone_id")
    return work_by(
        signals,
        "device_id",
        lambda some: work(join_geofences(some, fences)),
        lambda busy: matches_by_area(busy, fences, work, busy_work) if busy_work else work(join_geofences(busy, fences)),
        in_order,
    )


def _visit_order():
    return [F.col("observation_ts").asc_nulls_last(), F.col("grid_cell_id").asc()]


def match_signals(
    signals: DataFrame,
    fences: DataFrame,
    start=DEFAULT_START,
    end=DEFAULT_END,
    source_type: str = VISIT_SOURCE,
) -> DataFrame:
    """Matched signals numbered per device and location in time order.

    ``visit_sequence`` counts from 1 by ``observation_ts`` (NULL last), then
    cell id.  Repeated signal rows give repeated matches.  Close device ids lie
    in the same partition.
    """
    return matches_by_device(
        visit_signals(signals, start, end, source_type), fences, _numbered, _numbered_busy, in_order=True
    )


def _numbered(matches: DataFrame, *place: str) -> DataFrame:
    visits = Window.partitionBy(*place, "device_id", "location_id").orderBy(*_visit_order())
    return matches.withColumn("visit_sequence", F.row_number().over(visits))


def _numbered_busy(matches: DataFrame) -> DataFrame:
    # Signals without a time follow by cell, so they are split by cell.
    bucket = F.when(F.col("observation_ts").isNull(), F.lit(1 << 62) + F.col("grid_cell_id")).otherwise(
        second_bucket(F.col("observation_ts"))
    )
    return number_within(
        stored(matches, "matches"), ["device_id", "location_id"], _visit_order(), bucket, "visit_sequence"
    )


def earliest_match(matches: DataFrame) -> DataFrame:
    """The earliest match per device and location (NULL time last, then lower cell)."""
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
    return matches.groupBy("device_id", "location_id").agg(first).select(
        "device_id",
        "v.observation_ts",
        "v.grid_cell_id",
        "location_id",
        "v.location_name",
        "v.region_name",
        "v.proximity_tier",
    )


def first_visits(
    signals: DataFrame,
    fences: DataFrame,
    start=DEFAULT_START,
    end=DEFAULT_END,
    source_type: str = VISIT_SOURCE,
) -> DataFrame:
    """Each device's earliest matched signal per location in the window."""
    return matches_by_device(visit_signals(signals, start, end, source_type), fences, earliest_match)


def visit_rollup(visits: DataFrame) -> DataFrame:
    """Visits by region and store name, with region subtotals and a grand total.

    ``grouping_id`` is 0 for a detail row, 1 for a region subtotal and 3 for
    the total, so a NULL name is never confused with a subtotal.  Distinct
    devices are recounted at each level.  Sorted by region then name, NULLs
    and subtotals last.
    """
    agg = visits.rollup("region_name", "location_name").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.count_distinct("device_id").alias("unique_devices"),
        F.count(F.lit(1)).alias("total_visits"),
        F.min("observation_ts").alias("first_visit"),
        F.max("observation_ts").alias("last_visit"),
    )
    return agg.select(
        "region_name",
        "location_name",
        "grouping_id",
        "unique_devices",
        "total_visits",
        "first_visit",
        "last_visit",
    ).orderBy(
        (F.col("grouping_id") == 3).asc(),
        F.col("region_name").asc_nulls_last(),
        (F.col("grouping_id") == 1).asc(),
        F.col("location_name").asc_nulls_last(),
    )


def campaign_audience(visits: DataFrame, segments: DataFrame) -> DataFrame:
    """Audience rows tagged by source, without deduplication.

    One ``visit_based`` row per first visit, plus one ``ip_matched`` or
    ``lookalike`` row per segment row with exactly that segment name.
    """
    given = segments.where(F.col("segment").isin("ip_matched", "lookalike")).select(
        "device_id", F.col("segment").alias("source")
    )
    visit_based = visits.select("device_id", F.lit("visit_based").alias("source"))
    return visit_based.unionByName(given)


def audience_sources(audience: DataFrame) -> DataFrame:
    """One row per device with its sorted distinct sources and its row count."""
    return (
        audience.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            F.array_sort(F.collect_set("source")).alias("sources"),
            F.count(F.lit(1)).alias("row_count"),
        )
    )


def location_daily_visitors(signals: DataFrame, fences: DataFrame) -> DataFrame:
    """Distinct visiting devices and matches per location and day, whole history."""
    matches = join_geofences(visit_signals(signals), fences).where(F.col("observation_ts").isNotNull())
    return (
        matches.groupBy("location_id", F.to_date("observation_ts").alias("visit_date"))
        .agg(F.count_distinct("device_id").alias("visitors"), F.count(F.lit(1)).alias("signals"))
    )


def device_dwell(signals: DataFrame, fences: DataFrame) -> DataFrame:
    """Time from first to last matched signal per device, location and day."""
    timed = visit_signals(signals).where(F.col("observation_ts").isNotNull())
    stats = matches_by_device(
        timed,
        fences,
        lambda matches: matches.groupBy(
            "device_id", "location_id", F.to_date("observation_ts").alias("visit_date")
        ).agg(
            F.min("observation_ts").alias("first_ts"),
            F.max("observation_ts").alias("last_ts"),
            F.count(F.lit(1)).alias("signals"),
        ),
    )
    return stats.select(
        "device_id",
        "location_id",
        "visit_date",
        "first_ts",
        "last_ts",
        F.expr("timestampdiff(SECOND, first_ts, last_ts)").cast("long").alias("dwell_seconds"),
        "signals",
    )


def visit_frequency(
    signals: DataFrame,
    fences: DataFrame,
    start=DEFAULT_START,
    end=DEFAULT_END,
) -> DataFrame:
    """Distinct visit days and matches per device and covered location in the window.

    The basis of frequency caps: how often each device came back to a store.
    Matches without a time are ignored.
    """
    matches = join_geofences(visit_signals(signals, start, end), fences).where(F.col("observation_ts").isNotNull())
    return matches.groupBy("device_id", "location_id").agg(
        F.count_distinct(F.to_date("observation_ts")).alias("visit_days"),
        F.count(F.lit(1)).alias("signals"),
        F.min("observation_ts").alias("first_visit"),
        F.max("observation_ts").alias("last_visit"),
    )


# Largest gap, in seconds, between two matched signals of one visit session.
SESSION_GAP_SECONDS = 1800


def _session_columns():
    return (
        F.min("observation_ts").alias("session_start"),
        F.max("observation_ts").alias("session_end"),
        F.count(F.lit(1)).alias("signals"),
    )


def _gap_us(earlier, later):
    return F.expr(f"timestampdiff(MICROSECOND, {earlier}, {later})")


def dwell_sessions(signals: DataFrame, fences: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Visit sessions per device and location: matches no more than ``gap_seconds`` apart.

    Matches without a time are ignored.
    """
    gap_us = int(gap_seconds) * 1_000_000
    sessions = matches_by_device(
        visit_signals(signals).where(F.col("observation_ts").isNotNull()),
        fences,
        lambda matches, *place: _sessions(matches, gap_us, *place),
        lambda matches: _busy_sessions(matches, gap_us),
    )
    return sessions.select(
        "device_id",
        "location_id",
        "session_start",
        "session_end",
        F.expr("timestampdiff(SECOND, session_start, session_end)").cast("long").alias("dwell_seconds"),
        "signals",
    )


def _sessions(matches: DataFrame, gap_us: int, *place: str) -> DataFrame:
    key = [*place, "device_id", "location_id"]
    along = Window.partitionBy(*key).orderBy("observation_ts")
    begins = F.col("__prev").isNull() | (_gap_us("__prev", "observation_ts") > gap_us)
    return (
        matches.select(*key, "observation_ts")
        .withColumn("__prev", F.lag("observation_ts").over(along))
        .withColumn("__session", F.count_if(begins).over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(*key, "__session")
        .agg(*_session_columns())
        .drop("__session")
    )


def _busy_sessions(timed: DataFrame, gap_us: int) -> DataFrame:
    """The same for devices with very many matches.

    Sessions are found inside (device, location, hour) buckets and stitched
    across bucket edges from one summary row per bucket, so a device with a
    huge number of signals at one store is never ordered in a single task.
    """
    matches = stored(timed.select("device_id", "location_id", "observation_ts"), "timed_matches")
    keyed = matches.select(
        F.struct("device_id", "location_id").alias("__grp"),
        (second_bucket(F.col("observation_ts")) / 3600).cast("long").alias("__hour"),
        "observation_ts",
    )
    in_bucket = Window.partitionBy("__grp", "__hour").orderBy("observation_ts")
    local = keyed.withColumn("__prev", F.lag("observation_ts").over(in_bucket)).withColumn(
        "__k",
        F.sum(
            F.when(F.col("__prev").isNull() | (_gap_us("__prev", "observation_ts") > gap_us), 1).otherwise(0)
        ).over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    buckets = local.groupBy("__grp", "__hour").agg(
        F.min("observation_ts").alias("__first"),
        F.max("observation_ts").alias("__last"),
        F.max("__k").alias("__n"),
    )
    along = Window.partitionBy("__grp").orderBy("__hour")
    stitched = (
        buckets.withColumn("__prev_last", F.lag("__last").over(along))
        .withColumn(
            "__cont",
            F.when(
                F.col("__prev_last").isNotNull() & (_gap_us("__prev_last", "__first") <= gap_us), 1
            ).otherwise(0),
        )
        .select(
            "__grp",
            "__hour",
            F.coalesce(
                F.sum("__n").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).alias("__before"),
            F.sum("__cont").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(
                "__merged"
            ),
        )
    )
    numbered = local.join(stitched, ["__grp", "__hour"]).withColumn(
        "__session", F.col("__before") + F.col("__k") - F.col("__merged")
    )
    return (
        numbered.groupBy("__grp", "__session")
        .agg(*_session_columns())
        .select("__grp.device_id", "__grp.location_id", "session_start", "session_end", "signals")
    )


def campaign_delivery(
    locations: DataFrame,
    signals: DataFrame,
    segments: DataFrame,
    out_dir: str,
    start=DEFAULT_START,
    end=DEFAULT_END,
) -> DataFrame:
    """The whole delivery job; returns the visit report.

    Writes, under ``out_dir``: the cover clustered by cell, the numbered
    matches clustered by device and the audience table (replaced).  Later
    steps read the written tables, which cuts the lineage.
    """
    spark = locations.sparkSession
    write_clustered(geofence_cover(locations), f"{out_dir}/cover", "grid_cell_id", "location_id")
    # The matches come dealt by ranges of devices, so clustering them takes no other shuffle.
    matches = match_signals(signals, stored(geofences(locations), "geofences"), start, end)
    matches = matches.sortWithinPartitions("device_id", "location_id", "visit_sequence")
    replace_table(matches, f"{out_dir}/matches")
    matches = spark.read.parquet(f"{out_dir}/matches")
    visits = matches.where(F.col("visit_sequence") == 1).drop("visit_sequence")
    replace_table(campaign_audience(visits, segments), f"{out_dir}/audience")
    return visit_rollup(visits)


# ---------------------------------------------------------------------------
# Runners: bind the tables stored as Parquet under one folder.


def _tables(spark: SparkSession, tables_dir: str, *names: str):
    return [read_table(spark, tables_dir, n) for n in names]


def run_geofence_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    (locations,) = _tables(spark, tables_dir, "target_locations")
    return geofence_cover(locations)


def run_match_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    locations, signals = _tables(spark, tables_dir, "target_locations", "device_signals")
    return match_signals(signals, geofences(locations))


def run_first_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    locations, signals = _tables(spark, tables_dir, "target_locations", "device_signals")
    return first_visits(signals, geofences(locations))


def run_visit_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    locations, signals = _tables(spark, tables_dir, "target_locations", "device_signals")
    return visit_rollup(first_visits(signals, geofences(locations)))


def _audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    locations, signals, segments = _tables(
        spark, tables_dir, "target_locations", "device_signals", "device_segments"
    )
    return campaign_audience(first_visits(signals, geofences(locations)), segments)


def run_campaign_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the published audience table and return it."""
    return replace_table(_audience(spark, tables_dir), output_dir(spark, "campaign_audience") + "/audience")


def run_audience_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience_sources(_audience(spark, tables_dir))


def run_location_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    locations, signals = _tables(spark, tables_dir, "target_locations", "device_signals")
    return location_daily_visitors(signals, geofences(locations))


def run_device_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    locations, signals = _tables(spark, tables_dir, "target_locations", "device_signals")
    return device_dwell(signals, geofences(locations))


def run_visit_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    locations, signals = _tables(spark, tables_dir, "target_locations", "device_signals")
    return visit_frequency(signals, geofences(locations))


def run_dwell_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    locations, signals = _tables(spark, tables_dir, "target_locations", "device_signals")
    return dwell_sessions(signals, geofences(locations))


def run_campaign_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    locations, signals, segments = _tables(
        spark, tables_dir, "target_locations", "device_signals", "device_segments"
    )
    return campaign_delivery(locations, signals, segments, output_dir(spark, "campaign_delivery"))
