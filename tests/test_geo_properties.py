"""Properties of the grid and distance functions over generated points."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geoaudience.functions import geo
from geoaudience.operators.geofence import expand_to_cells

points = st.lists(
    st.tuples(
        st.floats(min_value=-80.0, max_value=80.0, allow_nan=False),
        st.floats(min_value=-180.0, max_value=179.9999, allow_nan=False),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=8, deadline=None)
@given(points)
def test_centre_is_within_half_a_cell_diagonal(spark, pts):
    df = spark.createDataFrame(pts, "lat double, lon double")
    centre = geo.cell_center(geo.cell_id(F.col("lat"), F.col("lon")))
    out = df.select(geo.haversine_m("lat", "lon", centre["lat"], centre["lon"]).alias("d")).collect()
    half_diagonal = 11.12 * math.sqrt(2) / 2 + 1e-6
    assert all(r["d"] <= half_diagonal for r in out)


@settings(max_examples=8, deadline=None)
@given(points)
def test_expansion_holds_the_own_cell_and_nothing_beyond_the_radius(spark, pts):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "location_id long, lat double, lon double")
    cells = expand_to_cells(df)
    own = df.select("location_id", geo.cell_id(F.col("lat"), F.col("lon")).alias("grid_cell_id"))
    assert own.join(cells, ["location_id", "grid_cell_id"], "left_anti").count() == 0
    centre_limit = 91.44 + 11.12 * math.sqrt(2)
    assert cells.where(F.col("center_distance_m") > centre_limit).count() == 0


@settings(max_examples=8, deadline=None)
@given(points, points)
def test_haversine_is_symmetric(spark, a, b):
    n = min(len(a), len(b))
    rows = [(a[i][0], a[i][1], b[i][0], b[i][1]) for i in range(n)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    out = df.select(
        geo.haversine_m("a", "b", "c", "d").alias("x"), geo.haversine_m("c", "d", "a", "b").alias("y")
    ).collect()
    assert all(math.isclose(r["x"], r["y"], rel_tol=1e-9, abs_tol=1e-6) for r in out)


def test_circles_near_a_pole_touch_the_cells_that_hold_their_points(spark):
    """Cells of 0.1 degrees against points spread densely over each circle."""
    radius, s = 9_000.0, 10
    places = [(1, 89.98, 10.0), (2, 90.0, 0.0), (3, -89.96, -179.99), (4, 89.7, 179.95), (5, 45.05, 7.0)]
    df = spark.createDataFrame(places, "location_id long, lat double, lon double")
    cover = expand_to_cells(df, radius_m=radius, accuracy=1)
    rows = [(r.location_id, r.grid_cell_id) for r in cover.select("location_id", "grid_cell_id").collect()]
    assert len(rows) == len(set(rows))

    expected = set()
    for place, lat, lon in places:
        phi = math.radians(lat)
        for ring in range(1, 201):
            angle = radius * 0.999999 * ring / 200 / (geo.EARTH_DIAMETER_M / 2)
            for step in range(7200):
                bearing = 2 * math.pi * (step + 0.5) / 7200
                up = math.sin(phi) * math.cos(angle) + math.cos(phi) * math.sin(angle) * math.cos(bearing)
                east = math.sin(bearing) * math.sin(angle) * math.cos(phi)
                turn = math.degrees(math.atan2(east, math.cos(angle) - math.sin(phi) * up))
                r = min(math.floor(math.degrees(math.asin(up)) * s), 90 * s - 1)
                c = math.floor((lon + turn) * s)
                expected.add((place, (r + 90 * s) * 360 * s + (c + 180 * s) % (360 * s)))
    assert expected - {(p, c) for p, c in expected if p == 2} <= set(rows)
    # Around the pole itself the circle is one whole ring of cells.
    assert {c for p, c in rows if p == 2} == {(180 * s - 1) * 360 * s + c for c in range(360 * s)}
    # A sliver between two sampled points is all that may be missing there.
    assert len(set(rows) - expected) <= 0.01 * len(rows) + sum(p == 2 for p, _ in rows)
