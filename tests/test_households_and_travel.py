"""Hand-worked rows for visit measurement, shared visitors, jumps, household reports and the presence map."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from geoaudience.plans.households import household_graph_publish
from geoaudience.plans.intake import impossible_travel
from geoaudience.plans.privacy import anonymous_presence_map
from geoaudience.sources.releases import live_table

NOON = dt.datetime(2024, 3, 5, 12)
DEGREE_M = 12_742_000 * math.pi / 360


def test_jumps_within_and_across_hours(spark):
    def at(seconds: float) -> dt.datetime:
        return NOON + dt.timedelta(seconds=seconds)

    rows = [
        # Across the antimeridian: near, so no jump; repeated reports count once.
        ("walker", at(0), 0.0, 179.9999), ("walker", at(0), 0.0, 179.9999), ("walker", at(1), 0.0, -179.9999),
        # One degree in no time, and back two days later.
        ("twin", at(0), 10.0, 0.0), ("twin", at(0), 11.0, 0.0), ("twin", at(172_800), 10.0, 0.0),
        # One degree (111.2 km) in 370 s is faster than 300 m/s, in 371 s it is not; both steps cross an hour.
        ("fast", at(3599.5), 0.0, 0.0), ("fast", at(3969.5), 1.0, 0.0), ("slow", at(3599.5), 0.0, 0.0), ("slow", at(3970.5), 1.0, 0.0),
        # Under 1,000 m at once is no jump; unusable reports are no positions.
        ("near", at(0), 0.0, 0.0), ("near", at(0), 0.008, 0.0), ("near", None, 50.0, 0.0), ("near", at(0), float("nan"), 0.0), ("near", at(0), 95.0, 0.0),
    ]
    pings = spark.createDataFrame([(*r, None) for r in rows], "device_id string, ping_ts timestamp_ntz, lat double, lon double, ip_address string")
    found = {r.device_id: tuple(r)[1:] for r in impossible_travel(pings).collect()}
    assert found == {"twin": (3, 1, pytest.approx(DEGREE_M)), "fast": (2, 1, pytest.approx(DEGREE_M))}


def test_presence_is_coarser_where_devices_are_few(spark, tmp_path):
    def cell(row: int, col: int) -> int:
        return row * 3_600_000 + col

    rows = [(f"d{k}", cell(1_000_000, 5)) for k in range(10)]
    rows += [(f"e{k}", cell(1_000_001, 5 + k)) for k in range(5)] + [(f"f{k}", cell(1_000_009, 9)) for k in range(5)]
    rows += [(f"g{k}", cell(200_000, 5)) for k in range(9)] + [("g0", cell(200_000, 5))] * 20
    rows += [(f"h{k}", c) for k in range(10) for c in (0, None, -1, 6_480_000_000_000)]
    found = anonymous_presence_map(spark.createDataFrame(rows, "device_id string, grid_cell_id long"), str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [(3, 100_000 * 360_000, 10), (4, cell(1_000_000, 5), 10)]


def test_new_households_are_minted_once(spark, tmp_path):
    schema = "household_id long, parcel_id long, postal_code_ext string, zip5 string, zip4 string, zip2 string, state string, city string, address_1 string, address_2 string"
    codes = [(None, "1"), (None, "1"), (None, "2"), (5, "2"), (None, None), (None, ""), (None, "3")]
    records = spark.createDataFrame([(h, None, code, *[None] * 7) for h, code in codes], schema)
    postal = spark.createDataFrame([("3", 40, "supplementary"), ("1", None, "primary")], "postal_code_ext string, household_id long, provider string")
    parcels = spark.createDataFrame([(70, 41), (71, 41)], "parcel_id long, household_id long")
    root = str(tmp_path / "graph")

    def rows(df):
        return sorted((tuple(r)[:3] for r in df.collect()), key=str)

    first = household_graph_publish(records, postal, parcels, root)
    expected = [(41, 70, "1"), (41, 70, "1"), (42, None, "2"), (5, None, "2"), (None, None, None), (None, None, ""), (40, None, "3")]
    assert rows(first) == sorted(expected, key=str)
    reference = live_table(spark, root, "postal_households")
    assert reference.count() == 4
    # Neither the written records nor the original ones lead to more households.
    for again in (first, records):
        assert rows(household_graph_publish(again, reference, parcels, root)) == rows(first)
        assert live_table(spark, root, "postal_households").count() == 4
