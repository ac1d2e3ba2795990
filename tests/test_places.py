"""Places planted in signals are found; passing through makes none."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from geoaudience.plans.places import device_places


def cell(lat: float, lon: float) -> int:
    return (math.floor(lat * 1e4) + 900_000) * 3_600_000 + (math.floor(lon * 1e4) + 1_800_000) % 3_600_000


def test_planted_places_are_found(spark):
    """All devices are made up for the test."""
    rng, rows = np.random.default_rng(6), []
    homes = {f"d{k}": (rng.uniform(-60, 60), rng.uniform(-170, 170)) for k in range(20)} | {"edge": (10.0, 180.0), "busy": (1.0, 2.0)}
    for device, (lat, lon) in homes.items():
        for day in range(1, 15):
            for _ in range(60 if device == "busy" else 1):
                for hour, north in ((23, 0.0), (10, 0.05)):
                    at = dt.datetime(2024, 3, day, hour, int(rng.integers(60)), int(rng.integers(60)))
                    rows.append((device, at, cell(lat + north + rng.normal() * 2e-4, lon + rng.normal() * 2e-4)))
            # Seen once somewhere else every day.
            rows.append((device, dt.datetime(2024, 3, day, 15), cell(rng.uniform(-60, 60), rng.uniform(-170, 170))))
    rows += [("d0", None, cell(0, 0))] * 5 + [("d0", dt.datetime(2024, 3, 1), None)] * 5 + [("one day", dt.datetime(2024, 3, 1), cell(5, 5))] * 9
    df = spark.createDataFrame(rows, "device_id string, observation_ts timestamp_ntz, grid_cell_id long")
    found: dict[str, dict] = {}
    for r in device_places(df).collect():
        if r.kind != "other":
            assert r.kind not in found.setdefault(r.device_id, {})
            found[r.device_id][r.kind] = r
    assert set(found) == set(homes)
    for device, (lat, lon) in homes.items():
        home, work = found[device]["home"], found[device]["work"]
        assert home.lat == pytest.approx(lat, abs=5e-4) and work.lat == pytest.approx(lat + 0.05, abs=5e-4)
        assert abs((home.lon - lon + 180) % 360 - 180) < 5e-4 and -180 <= home.lon < 180
        assert home.days >= 12 and home.night_share == 1 and work.night_share == 0
    assert device_places(df.limit(0)).count() == 0
