"""Publishing tables together, and the jobs that replace live tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from geoaudience.plans.lists import live_map_refresh
from geoaudience.plans.privacy import device_erasure
from geoaudience.sources.releases import live_table, publish_release

DAY = dt.date(2024, 3, 1)


def test_a_release_that_stops_midway_is_never_read(spark, tmp_path):
    root = str(tmp_path / "live")
    assert live_table(spark, root, "a") is None
    publish_release(spark, root, {"a": spark.range(3), "b": spark.range(5)})
    failing = spark.range(1).select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(PySparkException):
        publish_release(spark, root, {"a": spark.range(9), "b": failing})
    assert live_table(spark, root, "a").count() == 3 and live_table(spark, root, "b").count() == 5
    # The next release builds on the live version of the table it replaces.
    publish_release(spark, root, {"a": live_table(spark, root, "a").union(spark.range(1))})
    assert live_table(spark, root, "a").count() == 4 and live_table(spark, root, "b").count() == 5


def test_map_refresh_renews_due_lists_only(spark, tmp_path):
    lists = spark.createDataFrame(
        [(1, "OK", DAY, DAY), (2, "OK", DAY, DAY), (3, "ERROR", DAY, DAY)], "list_id long, status string, load_date date, last_update date"
    ).withColumn("list_name", F.lit("n")).select("list_id", "list_name", "status", "load_date", "last_update")
    feed = spark.createDataFrame([], "list_id long, status string, load_date date, last_update date, feed_ts timestamp_ntz")
    points = spark.createDataFrame(
        [(10, 1, 40.0, -74.0), (20, 2, 40.0, -74.0), (21, 2, None, None), (30, 3, 0.0, 179.99999)], "location_id long, list_id long, lat double, lon double"
    )
    # List 1 is mapped; list 2 misses a point, list 3 its only one.
    old = [(7, 10, 1, 1.0), (7, 10, 1, 1.0), (8, 20, 2, 1.0), (9, 99, 2, 1.0), (9, 98, None, None), (9, 97, 50, 1.0)]
    live = spark.createDataFrame(old, "grid_cell_id long, point_id long, list_id long, distance_m double")
    rows = [tuple(r) for r in live_map_refresh(lists, feed, points, live, str(tmp_path / "map")).collect()]
    kept = [r for r in rows if r[2] not in (2, 3)]
    assert sorted(kept, key=str) == sorted((r for r in old if r[2] != 2), key=str)
    assert {r[1] for r in rows if r[2] == 2} == {20} and len([r for r in rows if r[2] == 2]) > 200
    # Across the antimeridian, columns of both ends of the ring belong to the circle.
    assert {r[0] % 3_600_000 > 1_800_000 for r in rows if r[2] == 3} == {True, False}


def test_erasing_twice_erases_nothing_more(spark, tmp_path):
    """Device ids are made up for the test."""
    segments = spark.createDataFrame(
        [("a", "suppressed"), ("a", "suppressed"), ("a", "segment_a"), ("a", None), ("b", "segment_a"), (None, "suppressed"), ("A", "Suppressed")],
        "device_id string, segment string",
    )
    devices = spark.createDataFrame([("a", 1), ("a", 1), ("A", 1), ("b", 2), (None, 3)], "device_id string, campaign_id long")
    tables = {"device_segments": segments, "impressions": devices, "store_visits": devices.where("device_id = 'b'")}
    root = str(tmp_path / "erasure")
    first = device_erasure(tables, root).collect()
    assert sorted(map(tuple, first)) == [("device_segments", "a", 2), ("impressions", "a", 2)]
    left = {name: sorted(map(tuple, live_table(spark, root, name).collect()), key=str) for name in tables}
    assert left["impressions"] == [("A", 1), ("b", 2), (None, 3)] and left["store_visits"] == [("b", 2)]
    assert left["device_segments"].count(("a", "suppressed")) == 2 and len(left["device_segments"]) == 5
    assert device_erasure(tables, root).count() == 0
