"""Hand-worked rows for visit checks, trade areas, position intake and reach curves."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from geoaudience.plans.campaigns import campaign_reach_curve
from geoaudience.plans.intake import ping_ingest

NOON = dt.datetime(2024, 3, 5, 12)
PINGS = "device_id string, ping_ts timestamp_ntz, lat double, lon double, ip_address string"
DEGREE_M = 12_742_000 * math.pi / 360


def test_intake_of_positions(spark, tmp_path):
    rows = [
        ("a", NOON, 90.0, 180.0, "x"), ("a", NOON, 90.0, 180.0, "x"), ("a", NOON, 0.00001, 0.0, None), ("a", NOON, 0.00002, 0.0, None),
        ("b", None, None, 0.0, None), ("b", NOON, float("nan"), 0.0, None), ("b", NOON, 91.0, 0.0, None), ("b", NOON, 91.0, 0.0, None), ("b", NOON, 0.0, None, None),
    ]
    out = str(tmp_path / "intake")
    for _ in range(2):  # a rerun replaces its own output
        found = ping_ingest(spark.createDataFrame(rows, PINGS), out)
        top, equator = 1_799_999 * 3_600_000, 900_000 * 3_600_000 + 1_800_000
        assert sorted((r.grid_cell_id, r.ip_address) for r in found.collect()) == sorted([(top, "x"), (equator, None), (equator, None)], key=str)
        reasons = sorted(r.reason for r in spark.read.parquet(f"{out}/quarantine").collect())
        assert reasons == ["bad_position"] * 4 + ["no_time"]
    assert [p.name for p in (tmp_path / "intake" / "observations").glob("observation_date=*")] == ["observation_date=2024-03-05"]


def test_reach_grows_to_its_final_value(spark):
    day = [dt.date(2024, 3, d) for d in range(1, 5)]
    rows = [(1, day[0], "a"), (1, day[0], "a"), (1, day[0], "b"), (1, day[1], "a"), (1, day[3], "c"), (1, day[3], None), (1, None, "d"), (None, day[0], "a"), (2, day[2], "a")]
    found = campaign_reach_curve(spark.createDataFrame(rows, "campaign_id long, impression_date date, device_id string"))
    assert sorted(map(tuple, found.collect())) == [
        (1, day[0], 2, 2, 2 / 3), (1, day[1], 0, 2, 2 / 3), (1, day[3], 1, 3, 1.0), (2, day[2], 1, 1, 1.0)
    ]
