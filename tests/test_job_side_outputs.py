"""The whole jobs write side tables equal to the standalone queries."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from geoaudience.plans import delivery, households, lists
from tests.compare import _norm, _sort_key


def _rows(df):
    return sorted([tuple(_norm(v) for v in r) for r in df.collect()], key=_sort_key)


def _read(spark, sf, name):
    return spark.read.parquet(f"{sf}/{name}.parquet")


def test_delivery_writes_cover_matches_and_audience(spark, sf0001):
    out = tempfile.mkdtemp(prefix="geoaudience-delivery-")
    locations, signals, segments = (_read(spark, sf0001, n) for n in ("target_locations", "device_signals",
                                                                        "device_segments"))
    report = delivery.campaign_delivery(locations, signals, segments, out)
    assert _rows(report) == _rows(delivery.visit_rollup(delivery.first_visits(signals, delivery.geofences(locations))))
    cover = spark.read.parquet(f"{out}/cover")
    assert _rows(cover) == _rows(delivery.geofence_cover(locations))
    matches = spark.read.parquet(f"{out}/matches")
    assert _rows(matches) == _rows(delivery.match_signals(signals, delivery.geofences(locations)))
    audience = spark.read.parquet(f"{out}/audience")
    want = delivery.campaign_audience(delivery.first_visits(signals, delivery.geofences(locations)), segments)
    assert _rows(audience) == _rows(want)


def test_household_job_writes_new_households(spark, sf0001):
    out = tempfile.mkdtemp(prefix="geoaudience-households-")
    records, postal, parcels = (_read(spark, sf0001, n) for n in ("household_records", "postal_households", "parcels"))
    households.household_graph_build(records, postal, parcels, out)
    minted = spark.read.parquet(f"{out}/new_households")
    want = households.household_mint_ids(households.household_match(households.postal_code_extend(records), postal),
                                         postal)
    assert _rows(minted) == _rows(want)


def test_list_upkeep_writes_reports_and_rebuild(spark, sf0001):
    out = tempfile.mkdtemp(prefix="geoaudience-lists-")
    lst, feed, points, cell_map = (_read(spark, sf0001, n) for n in ("location_lists", "list_feed",
                                                                      "target_locations", "grid_cell_map"))
    result = lists.location_list_maintenance(lst, feed, points, cell_map, out)
    synced = lists.list_status_sync(lst, feed)
    assert _rows(result.drop("process_step")) == _rows(synced)
    assert result.where(F.col("process_step").isNotNull()).count() == 0
    assert _rows(spark.read.parquet(f"{out}/stale_lists")) == _rows(lists.stale_lists(synced, feed))
    assert _rows(spark.read.parquet(f"{out}/unmapped_lists")) == _rows(lists.unmapped_lists(synced, points, cell_map))
    rebuilt = spark.read.parquet(f"{out}/grid_cell_map_rebuild")
    assert _rows(rebuilt) == _rows(lists.grid_map_rebuild(points))
