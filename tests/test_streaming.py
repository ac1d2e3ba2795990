"""Streaming jobs stopped and restarted from their checkpoints equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from geoaudience.plans import delivery
from geoaudience.streaming import jobs
from geoaudience.streaming.sinks import read_latest
from tests.compare import _norm, _sort_key


def _rows(df):
    return sorted([tuple(_norm(v) for v in r) for r in df.collect()], key=_sort_key)


def _split_into_files(spark, sf_dir, folder, parts):
    signals = spark.read.parquet(f"{sf_dir}/device_signals.parquet")
    chunks = signals.randomSplit([1.0] * parts, seed=3)
    for i, chunk in enumerate(chunks):
        chunk.write.parquet(f"{folder}/part{i}")
    return signals


def test_first_visit_is_corrected_when_an_earlier_signal_arrives(spark):
    locations = spark.createDataFrame(
        [(1, 1, 10, 40.7, -74.0, 0, "Store", "S1", "1 Main St", None, "ny", "NY", "10001", "East")],
        "location_id long, region_id long, list_id long, lat double, lon double, status int, "
        "location_name string, store_code string, address_1 string, address_2 string, city string, "
        "state string, zip string, region_name string",
    )
    cover = delivery.geofence_cover(locations)
    cell = cover.orderBy("grid_cell_id").first()["grid_cell_id"]
    schema = (
        "device_id string, observation_ts timestamp_ntz, observation_date date, grid_cell_id long, "
        "source_type string, ip_address string, campaign_id long"
    )
    root = tempfile.mkdtemp(prefix="geoaudience-visits-")
    late = (("d1", dt.datetime(2024, 3, 9, 12, 0), dt.date(2024, 3, 9), cell, "primary", None, None),)
    early = (("d1", dt.datetime(2024, 3, 2, 8, 0), dt.date(2024, 3, 9), cell, "primary", None, None),)
    spark.createDataFrame(late, schema).write.parquet(f"{root}/in/a")
    stream_schema = spark.createDataFrame(late, schema).schema

    def run():
        stream = jobs.file_stream(spark, f"{root}/in/*/*.parquet", stream_schema, files_per_batch=1)
        jobs.start_first_visits(stream, delivery.geofences(locations), f"{root}/out", f"{root}/ck").awaitTermination()
        return read_latest(spark, f"{root}/out", jobs.VISIT_KEYS, delivery.MATCH_COLUMNS)

    assert run().first()["observation_ts"] == dt.datetime(2024, 3, 9, 12, 0)
    spark.createDataFrame(early, schema).write.parquet(f"{root}/in/b")
    current = run()
    assert current.count() == 1
    assert current.where(F.col("device_id") == "d1").first()["observation_ts"] == dt.datetime(2024, 3, 2, 8, 0)
