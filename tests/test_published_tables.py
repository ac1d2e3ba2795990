"""Tables that jobs keep under an output root, folders of partitioned writes, and jobs without input rows."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from geoaudience.plans import audiences, campaigns, daily, delivery, households
from geoaudience.session import OUTPUT_ROOT_SETTING
from geoaudience.sources.files import write_partitioned
from geoaudience.streaming import jobs

SIGNALS = (
    "device_id string, observation_ts timestamp_ntz, observation_date date, grid_cell_id long, "
    "source_type string, ip_address string, campaign_id long"
)


@pytest.fixture
def output_root(spark, tmp_path):
    spark.conf.set(OUTPUT_ROOT_SETTING, str(tmp_path))
    yield tmp_path
    spark.conf.unset(OUTPUT_ROOT_SETTING)


def test_tables_stay_under_the_output_root(spark, odd, output_root):
    once = campaigns.run_campaign_performance_report(spark, odd).count()
    assert campaigns.run_campaign_performance_report(spark, odd).count() == 2 * once > 0
    audience = delivery.run_campaign_audience(spark, odd).count()
    assert delivery.run_campaign_audience(spark, odd).count() == audience > 0
    minted = households.run_household_mint_ids(spark, odd).count()
    assert spark.read.parquet(f"{output_root}/household_mint_ids/new_households").count() == minted > 0


def test_a_second_backfill_skips_finished_days(spark, odd, output_root):
    daily.run_daily_backfill(spark, odd)
    files = {p: p.stat().st_mtime_ns for p in Path(output_root).rglob("*.parquet")}
    daily.run_daily_backfill(spark, odd)
    assert files and files == {p: p.stat().st_mtime_ns for p in Path(output_root).rglob("*.parquet")}


def test_partitioned_writes_do_not_open_a_file_per_task_and_folder(spark, tmp_path):
    rows = spark.range(0, 8000, 1, 40).select("id", F.date_add(F.lit("2024-03-01").cast("date"), (F.col("id") % 30).cast("int")).alias("day"))
    write_partitioned(rows, f"{tmp_path}/t", "day")
    assert len(list(Path(tmp_path).rglob("*.parquet"))) <= 30 + 8
    assert spark.read.parquet(f"{tmp_path}/t").count() == 8000


def test_jobs_without_signals_return_no_rows(spark, sf0001, tmp_path):
    spark.createDataFrame([], SIGNALS).write.parquet(f"{tmp_path}/device_signals.parquet")
    spark.read.parquet(f"{sf0001}/target_locations.parquet").write.parquet(f"{tmp_path}/target_locations.parquet")
    for run in (daily.run_daily_backfill, daily.run_event_day_stats_merge, jobs.run_streaming_cell_stats,
                jobs.run_streaming_first_visits):
        assert run(spark, str(tmp_path)).count() == 0, run.__name__


def test_merging_an_arrival_day_leaves_the_state_of_others(spark, tmp_path):
    day = dt.date(2024, 3, 5)
    rows = [("a", dt.datetime(2024, 3, 5, 9), day, 1, None, None, None),
            ("b", dt.datetime(2024, 3, 5, 9), day + dt.timedelta(days=1), 1, None, None, None)]
    signals = spark.createDataFrame(rows, SIGNALS)
    daily.merge_arrival_days(signals, str(tmp_path), [day])
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "state").rglob("*.parquet")}
    daily.merge_arrival_days(signals, str(tmp_path), [day + dt.timedelta(days=1)])
    after = {p: p.stat().st_mtime_ns for p in (tmp_path / "state").rglob("*.parquet")}
    assert before.items() < after.items()
    stats = daily.read_event_stats(spark, str(tmp_path)).collect()
    assert [(r["unique_devices"], r["total_signals"]) for r in stats] == [(2, 2)]


def test_ip_matches_take_one_step_from_a_visitor(spark):
    zero = "00000000-0000-0000-0000-000000000000"
    uses = "device_id string, ip_address string"
    signals = spark.createDataFrame(
        [("visitor", "10.0.0.1"), ("near", "10.0.0.1"), ("near", "10.0.0.1"), ("near", "10.0.0.2"),
         ("far", "10.0.0.2"), (zero, "10.0.0.1"), ("bad", "10.0.0.256"), ("visitor", "10.0.0.256")], uses)
    pings = spark.createDataFrame([("visitor", "10.0.0.9"), ("near", "10.0.0.9"), ("none", None)], uses)
    visits = spark.createDataFrame([("visitor",), (zero,)], "device_id string")
    assert [tuple(r) for r in audiences.ip_matched_audience(signals, pings, visits).collect()] == [("near", 2)]


def test_lift_compares_devices_of_one_region(spark):
    segments = spark.createDataFrame(
        [("a", "R1", "s"), ("b", "R1", "s"), ("c", "R1", "s"), ("d", "R1", "s"), ("d", "R1", "s"),
         ("x", "R1", "suppressed"), ("e", None, "s")], "device_id string, region string, segment string")
    seen = spark.createDataFrame([(1, "a"), (1, "b"), (1, "x"), (None, "c")], "campaign_id long, device_id string")
    visits = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (1, "c"), (2, "d")], "campaign_id long, device_id string")
    got = [tuple(r) for r in audiences.campaign_visit_lift(segments, seen, visits).collect()]
    assert got == [(1, "R1", 2, 2, 1.0, 2, 1, 0.5, 2.0)]
