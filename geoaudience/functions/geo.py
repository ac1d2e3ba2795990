"""Grid cells and distances as Column expressions.

The grid is a decimal-degree grid: with ``s = 10**accuracy`` a point falls in
row ``r = floor(lat * s)`` and column ``c = floor(lon * s)``; cell ``(r, c)``
spans ``[r/s, (r+1)/s]`` by ``[c/s, (c+1)/s]``.  Its id is

    (r + 90 s) * 360 s + pmod(c + 180 s, 360 s)

so longitude wraps at the antimeridian and every id fits a long for accuracy
0-7.  Turning a point into a cell id turns a spatial join into an equi-join.

Distances are haversine metres on a sphere of diameter 12,742,000 m, written in
the ``sin^2`` form and clamped to 1 before ``asin`` so that near and far points
are both resolved accurately.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere diameter in metres used by every distance in the product.
EARTH_DIAMETER_M = 12_742_000.0
# Feet per metre, used by the proximity tier.
FEET_PER_METRE = 3.28084
# Default geofence radius: 300 ft.
DEFAULT_RADIUS_M = 91.44
# Default grid accuracy (cells of about 11 m north to south).
DEFAULT_ACCURACY = 4
# Proximity tier boundary in whole feet: tier 3 up to this distance, else tier 4.
NEAR_TIER_MAX_FEET = 65

_RAD = math.pi / 180.0


def _c(x) -> Column:
    """A Column as is, a string as a column name, anything else as a literal."""
    if isinstance(x, Column):
        return x
    return F.col(x) if isinstance(x, str) else F.lit(x)


def scale(accuracy: int) -> int:
    """Cells per degree at ``accuracy``."""
    if not 0 <= accuracy <= 7:
        raise ValueError("accuracy must be between 0 and 7")
    return 10 ** accuracy


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    lat1, lon1, lat2, lon2 = map(_c, (lat1, lon1, lat2, lon2))
    half_dlat = (lat2 - lat1) * (_RAD / 2)
    half_dlon = (lon2 - lon1) * (_RAD / 2)
    a = F.pow(F.sin(half_dlat), 2) + F.cos(lat1 * _RAD) * F.cos(lat2 * _RAD) * F.pow(
        F.sin(half_dlon), 2
    )
    return F.lit(EARTH_DIAMETER_M) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def cell_row(lat, accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Grid row of a latitude (unbounded; see :func:`cell_id`)."""
    return F.floor(_c(lat) * F.lit(float(scale(accuracy)))).cast("long")


def cell_col(lon, accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Grid column of a longitude, not yet wrapped."""
    return F.floor(_c(lon) * F.lit(float(scale(accuracy)))).cast("long")


def cell_id_from_rc(row, col, accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Cell id of grid row ``row`` and (unwrapped) column ``col``.

    NULL when the row lies past a pole.
    """
    s = scale(accuracy)
    row, col = _c(row), _c(col)
    shifted = row + F.lit(90 * s)
    cid = shifted * F.lit(360 * s) + F.pmod(col + F.lit(180 * s), F.lit(360 * s))
    return F.when((shifted >= 0) & (shifted < F.lit(180 * s)), cid)


def is_position(lat, lon) -> Column:
    """Whether (lat, lon) is a place on the globe: neither NULL nor NaN, and in range, ends included."""
    lat, lon = _c(lat), _c(lon)
    inside = ~F.isnan(lat) & ~F.isnan(lon) & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    return F.coalesce(inside, F.lit(False))


def cell_id(lat, lon, accuracy: int = DEFAULT_ACCURACY, offset_lat=0, offset_lon=0) -> Column:
    """Id of the cell holding (lat, lon), shifted by whole cells.

    NULL for a NULL or NaN coordinate, a latitude outside [-90, 90] or a
    longitude outside [-180, 180]; latitude 90 belongs to the top row.
    """
    s = scale(accuracy)
    lat, lon = _c(lat), _c(lon)
    row = F.least(cell_row(lat, accuracy), F.lit(90 * s - 1))
    return F.when(
        is_position(lat, lon),
        cell_id_from_rc(row + _c(offset_lat), cell_col(lon, accuracy) + _c(offset_lon), accuracy),
    )


def cell_center(grid_cell_id, accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Struct ``(lat, lon)`` of a cell's centre; NULL fields for an invalid id."""
    s = scale(accuracy)
    g = _c(grid_cell_id)
    valid = (g >= 0) & (g < F.lit(180 * s * 360 * s))
    # Whole-number division: ids of fine grids do not fit into a double.
    row = F.call_function("div", g, F.lit(360 * s)) - F.lit(90 * s)
    col = F.pmod(g, F.lit(360 * s)) - F.lit(180 * s)
    return F.struct(
        F.when(valid, (row + 0.5) / F.lit(float(s))).alias("lat"),
        F.when(valid, (col + 0.5) / F.lit(float(s))).alias("lon"),
    )


def coarser_cell(grid_cell_id, accuracy: int, coarse: int) -> Column:
    """The cell of the coarser grid that holds a cell; NULL for an invalid id."""
    s, factor = scale(accuracy), 10 ** (accuracy - coarse)
    g = _c(grid_cell_id)
    row = F.call_function("div", F.call_function("div", g, F.lit(360 * s)), F.lit(factor))
    col = F.call_function("div", F.pmod(g, F.lit(360 * s)), F.lit(factor))
    return F.when((g >= 0) & (g < F.lit(180 * s * 360 * s)), row * F.lit(360 * scale(coarse)) + col)


def cell_row_col_near(grid_cell_id, lon, accuracy: int = DEFAULT_ACCURACY) -> tuple[Column, Column]:
    """Row and column of a cell, the column unwrapped to the side of ``lon`` it is nearest to."""
    s = scale(accuracy)
    g, own = _c(grid_cell_id), cell_col(lon, accuracy)
    row = F.call_function("div", g, F.lit(360 * s)) - F.lit(90 * s)
    return row, own + F.pmod(F.pmod(g, F.lit(360 * s)) - own, F.lit(360 * s)) - F.lit(180 * s)


def cell_center_distance_m(lat, lon, offset_lat, offset_lon, accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Metres from (lat, lon) to the centre of the cell that many cells away."""
    s = float(scale(accuracy))
    lat, lon = _c(lat), _c(lon)
    clat = (cell_row(lat, accuracy) + _c(offset_lat) + 0.5) / F.lit(s)
    clon = (cell_col(lon, accuracy) + _c(offset_lon) + 0.5) / F.lit(s)
    return haversine_m(lat, lon, clat, clon)


def cell_rect_distance_m(lat, lon, row, col, accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Metres from (lat, lon) to the nearest point of cell (row, col).

    ``col`` is the unwrapped column, so the clamp works across the antimeridian.
    Zero when the point lies inside the cell.  The nearest point lies on the
    cell's nearest meridian, at the foot of the perpendicular if the cell
    reaches it; close to a pole that is far from the point's own latitude.
    """
    s = float(scale(accuracy))
    lat, lon, row, col = map(_c, (lat, lon, row, col))
    near_lon = F.least(F.greatest(lon, col / F.lit(s)), (col + 1) / F.lit(s))
    foot = F.atan2(F.sin(lat * _RAD), F.cos(lat * _RAD) * F.cos((near_lon - lon) * _RAD)) / F.lit(_RAD)
    near_lat = F.least(F.greatest(foot, row / F.lit(s)), (row + 1) / F.lit(s))
    return haversine_m(lat, lon, near_lat, near_lon)


def proximity_tier(distance_m) -> Column:
    """3 when the distance rounds to at most 65 ft, otherwise 4 (also for NULL)."""
    feet = _c(distance_m) * F.lit(FEET_PER_METRE)
    return F.when(F.round(feet, 0) <= NEAR_TIER_MAX_FEET, F.lit(3)).otherwise(F.lit(4)).cast("int")


def half_widths(lat, radius_m, accuracy: int = DEFAULT_ACCURACY):
    """Cells to search on each side of a point so a ``radius_m`` circle is never clipped.

    North-south cells have a fixed height; east-west cells shrink towards the
    poles.  One extra cell covers the point's own offset inside its cell.  A
    circle around a pole needs every column: half a ring on each side.
    """
    s = scale(accuracy)
    lat, radius = _c(lat), _c(radius_m)
    angle = radius / F.lit(EARTH_DIAMETER_M / 2.0)
    n_lat = (F.ceil(angle / F.lit(_RAD) * F.lit(float(s))) + 1).cast("int")
    reach = F.sin(angle) / F.cos(lat * _RAD)
    n_lon = F.ceil(F.asin(reach) / F.lit(_RAD) * F.lit(float(s))) + 1
    around_pole = F.abs(lat) * _RAD + angle >= math.pi / 2
    n_lon = F.when(around_pole | (reach >= 1), F.lit(180 * s)).otherwise(F.least(n_lon, F.lit(180 * s)))
    return n_lat, n_lon.cast("int")
