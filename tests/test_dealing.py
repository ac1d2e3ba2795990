"""What is shuffled: signals once by device, never their many matches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from geoaudience.operators.geofence import expand_to_cells
from geoaudience.plans import delivery, places
from tests.test_plan_shapes import _plan

TABLES = ("device_signals", "target_locations")


def test_many_fences_match_by_area(spark, sf0001):
    """Zones too many to broadcast: the circles by area give the same matches."""
    signals, locations = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in TABLES)
    # On both sides of a meridian where areas meet, and of the antimeridian.
    edge = [(0.0, 179.99995), (0.01, -179.9999), (0.01, 0.00001), (0.02, 89.9999), (0.03, -0.00001)]
    rows = [(i, 0, "store", "R", lat, lon) for i, (lat, lon) in enumerate(edge)]
    extra = spark.createDataFrame(rows, "location_id long, status int, location_name string, region_name string, lat double, lon double")
    fences = delivery.geofences(locations.select(extra.columns).unionByName(extra))
    noon = F.lit(dt.datetime(2024, 3, 1, 12)).cast("timestamp_ntz").alias("observation_ts")
    cells = expand_to_cells(extra, radius_m=120).select(F.lit("d").alias("device_id"), noon, "grid_cell_id")
    seen = delivery.visit_signals(signals).unionByName(cells)
    by_area = delivery._fences_by_area(fences)
    cap = by_area.count()
    assert cap < fences.count()
    want = sorted(map(repr, delivery.join_geofences(seen, fences).collect()))
    got = delivery.join_geofences(seen, fences, broadcast_rows=cap)
    assert "area_id" in _plan(got) and sorted(map(repr, got.collect())) == want
