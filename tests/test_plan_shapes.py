"""Physical plans: no Python evaluation, no all-pairs joins, pushed filters and pruned columns."""

from __future__ import annotations

import contextlib
import io

import pytest

from geoaudience.operators import components
from geoaudience.plans import campaigns, delivery, households, lists, parcels, sketches


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PURE_QUERIES = [
    delivery.run_geofence_cover,
    delivery.run_match_signals,
    delivery.run_first_visits,
    delivery.run_visit_rollup,
    delivery.run_audience_sources,
    delivery.run_device_dwell,
    delivery.run_dwell_sessions,
    delivery.run_visit_frequency,
    campaigns.run_visit_attribution,
    campaigns.run_exposed_visit_attribution,
    campaigns.run_segment_overlap,
    households.run_parcel_link,
    households.run_address_parse,
    lists.run_stale_lists,
    lists.run_unmapped_lists,
    lists.run_cell_map_distance_audit,
    parcels.run_resolve_location,
    parcels.run_device_households,
    sketches.run_approx_cell_reach,
    sketches.run_approx_campaign_reach,
]


@pytest.mark.parametrize("runner", PURE_QUERIES, ids=[r.__name__.removeprefix("run_") for r in PURE_QUERIES])
def test_no_python_and_no_all_pairs(spark, sf0001, runner):
    plan = _plan(runner(spark, sf0001))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                 "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, node


def test_delivery_window_reaches_the_scan(spark, sf0001):
    plan = _plan(delivery.run_first_visits(spark, sf0001))
    assert "GreaterThanOrEqual(observation_date,2024-03-01)" in plan
    assert "LessThanOrEqual(observation_date,2024-03-31)" in plan
    assert "EqualTo(source_type,primary)" in plan


def test_a_round_of_components_shuffles_edges_few_times(spark):
    edges = spark.range(10).selectExpr("id + 1 AS u", "id AS v")
    plan = _plan(components._small_star(components._large_star(edges))).split("\n\n")[0]
    # Twice for each of the two stars, the first of which both sides of the second read, and once for the result.
    assert plan.count("Exchange") <= 7
    assert "Union" not in plan
