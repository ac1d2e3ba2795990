"""Expanding points into the grid cells their circles touch.

A point and a radius become one row per cell whose rectangle has a point
within the radius.  The search box is derived per row from the latitude, so
circles are never clipped at high latitudes; the box is generated with two
``explode(sequence(...))`` calls and trimmed to a disc by an exact
point-to-rectangle distance.  Everything stays in native expressions, and the
fan-out (a few hundred cells per point) happens after the points are spread
over the cluster, so the expanded table is produced in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoaudience.functions import geo


def expand_to_cells(
    points: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    radius_m: float = geo.DEFAULT_RADIUS_M,
    accuracy: int = geo.DEFAULT_ACCURACY,
    half_width: int | None = None,
) -> DataFrame:
    """One row per point and touched cell.

    Adds ``offset_lat`` and ``offset_lon`` (cells from the point's own cell,
    unwrapped), ``grid_cell_id`` and ``center_distance_m`` (point to the
    cell's centre, which may exceed the radius).  Points with a NULL
    coordinate produce no rows.  ``half_width`` fixes the search box instead
    of deriving it from the latitude; a fixed box may clip the circle.
    """
    s = geo.scale(accuracy)
    plat, plon = F.col(lat), F.col(lon)
    if half_width is None:
        n_lat, n_lon = geo.half_widths(plat, F.lit(float(radius_m)), accuracy)
    else:
        n_lat = n_lon = F.lit(int(half_width))
    valid = points.where(plat.isNotNull() & plon.isNotNull() & ~F.isnan(plat) & ~F.isnan(plon))
    # Points are few and their expansion is hundreds of times larger: spread
    # the points over every core first so the fan-out and its trigonometry run
    # in parallel even when the point table is a single small file.
    valid = valid.repartition(points.sparkSession.sparkContext.defaultParallelism)
    boxed = (
        valid.withColumn("offset_lat", F.explode(F.sequence(-n_lat, n_lat)))
        # A full ring of columns holds each of them once.
        .withColumn("offset_lon", F.explode(F.sequence(-n_lon, F.least(n_lon, F.lit(180 * s - 1)))))
    )
    row = F.least(geo.cell_row(plat, accuracy), F.lit(90 * s - 1)) + F.col("offset_lat")
    col = geo.cell_col(plon, accuracy) + F.col("offset_lon")
    touched = boxed.where(geo.cell_rect_distance_m(plat, plon, row, col, accuracy) <= float(radius_m))
    center_lat = (row + 0.5) / F.lit(float(s))
    center_lon = (col + 0.5) / F.lit(float(s))
    return (
        touched.withColumn("grid_cell_id", geo.cell_id_from_rc(row, col, accuracy))
        .where(F.col("grid_cell_id").isNotNull())
        .withColumn("center_distance_m", geo.haversine_m(plat, plon, center_lat, center_lon))
        .withColumn("offset_lat", F.col("offset_lat").cast("int"))
        .withColumn("offset_lon", F.col("offset_lon").cast("int"))
    )
