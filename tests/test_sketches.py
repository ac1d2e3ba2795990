"""Approximate queries against exact answers, within their stated error."""

from __future__ import annotations

import duckdb

from geoaudience.plans import sketches


def _exact(sql: str):
    return duckdb.connect().execute(sql).fetchall()


def test_cell_reach_within_five_percent(spark, sf001):
    got = {r[0]: (r[1], r[2]) for r in sketches.run_approx_cell_reach(spark, sf001).collect()}
    want = {
        r[0]: (r[1], r[2])
        for r in _exact(
            f"SELECT grid_cell_id, count(DISTINCT device_id), count(*) FROM '{sf001}/device_signals.parquet' "
            "WHERE grid_cell_id IS NOT NULL GROUP BY 1"
        )
    }
    assert set(got) == set(want)
    close = sum(abs(got[k][0] - want[k][0]) <= 0.05 * want[k][0] for k in want)
    assert close >= 0.95 * len(want)
    assert all(want[k][0] / 2 <= got[k][0] <= want[k][0] * 2 for k in want if want[k][0] > 0)
    assert all(got[k][1] == want[k][1] for k in want)


def test_campaign_reach_rolls_days_up(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in sketches.run_approx_campaign_reach(spark, sf001).collect()}
    imp = f"'{sf001}/impressions.parquet'"
    want = {
        (r[0], r[1]): r[2]
        for r in _exact(
            f"SELECT campaign_id, impression_date, count(DISTINCT device_id) FROM {imp} "
            "WHERE campaign_id IS NOT NULL AND impression_date IS NOT NULL GROUP BY 1, 2 "
            f"UNION ALL SELECT campaign_id, NULL, count(DISTINCT device_id) FROM {imp} "
            "WHERE campaign_id IS NOT NULL GROUP BY 1"
        )
    }
    assert set(got) == set(want)
    close = sum(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)
    assert close >= 0.95 * len(want)


def test_activity_quantiles_have_the_right_rank(spark, sf001):
    got = {r[0]: (r[1], r[2], r[3]) for r in sketches.run_approx_activity_quantiles(spark, sf001).collect()}
    per_day = {}
    for day, n in _exact(
        f"SELECT observation_date, count(*) FROM '{sf001}/device_signals.parquet' GROUP BY observation_date, device_id"
    ):
        per_day.setdefault(day, []).append(n)
    assert set(got) == set(per_day)
    for day, counts in per_day.items():
        counts.sort()
        size = len(counts)
        for value, q in zip(got[day], (0.5, 0.9, 0.99)):
            below = sum(c < value for c in counts)
            at_most = sum(c <= value for c in counts)
            target = q * size
            assert below - 0.01 * size <= target <= at_most + 0.01 * size


def test_heavy_devices_are_exactly_the_heavy_ones(spark, sf001):
    got = {r[0]: r[1] for r in sketches.run_approx_heavy_devices(spark, sf001).collect()}
    shares = {
        r[0]: r[1]
        for r in _exact(
            f"SELECT device_id, count(*) / sum(count(*)) OVER () FROM '{sf001}/device_signals.parquet' "
            "WHERE device_id IS NOT NULL GROUP BY 1"
        )
    }
    assert all(d in got for d, s in shares.items() if s >= 0.01)
    assert all(shares[d] >= 0.009 for d in got)
    assert all(abs(got[d] - shares[d]) <= 0.001 for d in got)
