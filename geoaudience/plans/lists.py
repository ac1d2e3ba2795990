"""Location-list upkeep: status sync, staleness, unmapped points and the grid map.

The lists table is small and keyed; the feed, the points and the grid map
grow with the data.  Feed statuses are reduced to one row per list before
the update join, unmapped points are an anti join, and the grid map rebuild
reuses the geofence expansion so points are covered without clipping.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from geoaudience.functions import geo
from geoaudience.functions.text import differs_blank_as_null, greatest_strict
from geoaudience.operators.geofence import expand_to_cells
from geoaudience.session import output_dir
from geoaudience.sources.catalog import add_column_if_missing, create_table_as, truncate_reload
from geoaudience.sources.releases import live_table, publish_release
from geoaudience.sources.tables import read_table, stored

LIST_COLUMNS = ["list_id", "list_name", "status", "load_date", "last_update"]
FEED_COLUMNS = ["list_id", "status", "load_date", "last_update", "feed_ts"]
# List status that takes part in the staleness check (compared exactly).
OK_STATUS = "OK"
# Column added for incremental processing, and its type.
PROCESS_STEP_COLUMN = ("process_step", "VARCHAR(100)")
GRID_MAP_SCHEMA = StructType(
    [
        StructField("grid_cell_id", LongType()),
        StructField("point_id", LongType()),
        StructField("list_id", LongType()),
        StructField("distance_m", DoubleType()),
    ]
)


def list_status_sync(lists: DataFrame, feed: DataFrame) -> DataFrame:
    """Copy the feed status onto lists where it is present and differs.

    The feed status of a list is its smallest non-NULL status.  Rows are
    never inserted or deleted, and a second run changes nothing.
    """
    feed_status = (
        feed.where(F.col("list_id").isNotNull() & F.col("status").isNotNull())
        .groupBy("list_id")
        .agg(F.min("status").alias("__feed_status"))
    )
    joined = lists.join(feed_status, "list_id", "left")
    change = F.col("__feed_status").isNotNull() & differs_blank_as_null("status", "__feed_status")
    return joined.withColumn(
        "status", F.when(change, F.col("__feed_status")).otherwise(F.col("status"))
    ).select(*lists.columns)


def stale_lists(lists: DataFrame, snapshot: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """OK lists updated after their last load, or never loaded, against the snapshot.

    The later of the two update dates is NULL when either is NULL unless
    ``skip_nulls``; then it ignores a missing date.  So by default a loaded
    list without a snapshot row is never stale.
    """
    s = lists.select(*[F.col(c).alias(c) for c in LIST_COLUMNS])
    p = snapshot.select(*[F.col(c).alias(f"snap_{c}") for c in FEED_COLUMNS])
    joined = s.join(p, s["list_id"] == p["snap_list_id"], "left")
    later = (
        F.greatest("last_update", "snap_last_update")
        if skip_nulls
        else greatest_strict("last_update", "snap_last_update")
    )
    loaded = F.coalesce("load_date", "snap_load_date", F.lit("2000-01-01").cast("date"))
    updated = F.coalesce(later, "load_date", "snap_load_date", F.lit("2000-01-02").cast("date"))
    return joined.where((F.col("status") == OK_STATUS) & (loaded < updated))


def unmapped_lists(lists: DataFrame, points: DataFrame, cell_map: DataFrame) -> DataFrame:
    """Lists holding at least one point that has no row in the grid map."""
    unmapped = points.select(F.col("location_id").alias("point_id"), "list_id").join(
        cell_map.select("point_id"), "point_id", "left_anti"
    )
    return lists.join(unmapped.select("list_id"), "list_id", "left_semi").select(*LIST_COLUMNS)


def grid_map_rebuild(
    points: DataFrame,
    list_ids=None,
    radius_m: float = geo.DEFAULT_RADIUS_M,
    accuracy: int = geo.DEFAULT_ACCURACY,
) -> DataFrame:
    """Every cell within ``radius_m`` of each point, with the distance to the cell centre."""
    chosen = points if list_ids is None else points.where(F.col("list_id").isin(list(list_ids)))
    cells = expand_to_cells(chosen, radius_m=radius_m, accuracy=accuracy)
    return cells.select(
        "grid_cell_id",
        F.col("location_id").alias("point_id"),
        "list_id",
        F.col("center_distance_m").alias("distance_m"),
    )


def due_lists(lists: DataFrame, feed: DataFrame, points: DataFrame, cell_map: DataFrame) -> DataFrame:
    """Ids of the lists whose part of the live map has to be renewed: stale ones and those with unmapped points."""
    stale = stale_lists(lists, feed).select("list_id")
    return stale.unionByName(unmapped_lists(lists, points, cell_map).select("list_id")).distinct()


def refreshed_map(cell_map: DataFrame, points: DataFrame, due: DataFrame) -> DataFrame:
    """``cell_map`` with the rows of the lists in ``due`` rebuilt from their points.

    All other rows stay as they are, repeats and rows without a list included.
    """
    due = due.select("list_id")
    rebuilt = grid_map_rebuild(points.join(due, "list_id", "left_semi"))
    kept = cell_map.join(due, "list_id", "left_anti")
    return kept.select(*GRID_MAP_SCHEMA.names).unionByName(rebuilt)


def live_map_refresh(
    lists: DataFrame, feed: DataFrame, points: DataFrame, cell_map: DataFrame, root: str
) -> DataFrame:
    """Renew the live grid map where it is due and return it.

    The new map becomes the live one only when it is complete; see
    :mod:`geoaudience.sources.releases`.  Once a map has been published under
    ``root``, that one is renewed; ``cell_map`` is the one to start from.
    """
    spark = lists.sparkSession
    live = live_table(spark, root, "grid_cell_map")
    live = cell_map if live is None else live
    due = stored(due_lists(lists, feed, points, live), "due_lists")
    return publish_release(spark, root, {"grid_cell_map": refreshed_map(live, points, due)})["grid_cell_map"]


# Largest difference, in metres, between a stored and a recomputed distance that still agrees.
DISTANCE_TOLERANCE_M = 0.01


def cell_map_distance_audit(cell_map: DataFrame, points: DataFrame) -> DataFrame:
    """Check every grid-map row against its point.

    ``orphan``: the point no longer exists; ``no_coordinates``: it has no
    lat/lon; ``ok``: the stored distance is within 1 cm of the distance to
    the cell centre; otherwise ``mismatch`` (also for a NULL stored distance).
    """
    pts = points.select(
        F.col("location_id").alias("__point"), F.col("lat").alias("__lat"), F.col("lon").alias("__lon"),
        F.lit(True).alias("__exists"),
    )
    joined = cell_map.join(pts, cell_map["point_id"] == pts["__point"], "left")
    center = geo.cell_center(F.col("grid_cell_id"))
    has_coords = F.col("__lat").isNotNull() & F.col("__lon").isNotNull()
    recomputed = F.when(has_coords, geo.haversine_m("__lat", "__lon", center["lat"], center["lon"]))
    verdict = (
        F.when(F.col("__exists").isNull(), F.lit("orphan"))
        .when(~has_coords, F.lit("no_coordinates"))
        .when(F.abs(F.col("distance_m") - F.col("recomputed_m")) <= DISTANCE_TOLERANCE_M, F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return (
        joined.withColumn("recomputed_m", recomputed)
        .withColumn("verdict", verdict)
        .select("grid_cell_id", "point_id", "list_id", "distance_m", "recomputed_m", "verdict")
    )


LISTS_TABLE = "synced_location_lists"
GRID_MAP_REBUILD_TABLE = "grid_cell_map_rebuild"


def store_lists_table(lists: DataFrame, location: str) -> str:
    """Store ``lists`` as the catalog table at ``location``, replacing it; return its name."""
    create_table_as(lists, LISTS_TABLE, location, replace=True)
    return LISTS_TABLE


def evolve_lists_table(spark: SparkSession, name: str) -> DataFrame:
    """Add the process-step column if it is missing; return the table."""
    add_column_if_missing(spark, name, *PROCESS_STEP_COLUMN)
    return spark.table(name)


def create_grid_map_table(spark: SparkSession, location: str) -> str:
    """An empty grid-map rebuild table with the map's schema."""
    create_table_as(spark.createDataFrame([], GRID_MAP_SCHEMA), GRID_MAP_REBUILD_TABLE, location, replace=True)
    return GRID_MAP_REBUILD_TABLE


def location_list_maintenance(
    lists: DataFrame,
    feed: DataFrame,
    points: DataFrame,
    cell_map: DataFrame,
    out_dir: str,
) -> DataFrame:
    """The whole upkeep job; returns the synced lists with ``process_step``.

    Stores the synced lists as a table, writes the stale and unmapped reports,
    truncates and reloads the rebuild map (the live map is untouched), then
    adds ``process_step`` if missing.
    """
    spark = lists.sparkSession
    list_table = store_lists_table(list_status_sync(lists, feed), f"{out_dir}/location_lists")
    synced = spark.table(list_table)
    stale_lists(synced, feed).write.mode("overwrite").parquet(f"{out_dir}/stale_lists")
    unmapped_lists(synced, points, cell_map).write.mode("overwrite").parquet(f"{out_dir}/unmapped_lists")
    rebuild = create_grid_map_table(spark, f"{out_dir}/grid_cell_map_rebuild")
    truncate_reload(grid_map_rebuild(points), rebuild)
    return evolve_lists_table(spark, list_table)


# ---------------------------------------------------------------------------
# Runners


def run_list_status_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    return list_status_sync(read_table(spark, tables_dir, "location_lists"), read_table(spark, tables_dir, "list_feed"))


def run_stale_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stale_lists(read_table(spark, tables_dir, "location_lists"), read_table(spark, tables_dir, "list_feed"))


def run_stale_lists_skip_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stale_lists(
        read_table(spark, tables_dir, "location_lists"),
        read_table(spark, tables_dir, "list_feed"),
        skip_nulls=True,
    )


def run_unmapped_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmapped_lists(
        read_table(spark, tables_dir, "location_lists"),
        read_table(spark, tables_dir, "target_locations"),
        read_table(spark, tables_dir, "grid_cell_map"),
    )


def run_grid_map_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    out_dir = output_dir(spark, "grid_map_rebuild")
    name = create_grid_map_table(spark, f"{out_dir}/grid_cell_map_rebuild")
    return truncate_reload(grid_map_rebuild(read_table(spark, tables_dir, "target_locations")), name)


def run_cell_map_distance_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_map_distance_audit(
        read_table(spark, tables_dir, "grid_cell_map"), read_table(spark, tables_dir, "target_locations")
    )


def run_add_column_if_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    out_dir = output_dir(spark, "add_column")
    name = store_lists_table(read_table(spark, tables_dir, "location_lists"), f"{out_dir}/location_lists")
    evolve_lists_table(spark, name)
    return evolve_lists_table(spark, name)


def run_location_list_maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_list_maintenance(
        read_table(spark, tables_dir, "location_lists"),
        read_table(spark, tables_dir, "list_feed"),
        read_table(spark, tables_dir, "target_locations"),
        read_table(spark, tables_dir, "grid_cell_map"),
        output_dir(spark, "location_list_maintenance"),
    )


def run_live_map_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live_map_refresh(
        read_table(spark, tables_dir, "location_lists"),
        read_table(spark, tables_dir, "list_feed"),
        read_table(spark, tables_dir, "target_locations"),
        read_table(spark, tables_dir, "grid_cell_map"),
        output_dir(spark, "live_map"),
    )
