"""File formats, catalog tables, markers and restarts, checked by round trips."""

from __future__ import annotations

import contextlib
import datetime as dt
import gzip
import io
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from geoaudience.plans import daily, delivery
from geoaudience.sources import catalog
from geoaudience.sources.files import (
    Field,
    export_csv_single,
    export_tsv_chunked,
    export_tsv_plain,
    load_delimited,
    read_csv,
    read_tsv,
    schema_of,
    write_partitioned,
)


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="geoaudience-test-")


def _gz_lines(path: Path) -> list[str]:
    with gzip.open(path, "rt", encoding="utf-8") as fh:
        return fh.read().splitlines()


def test_load_delimited_rejects_bad_lines(spark):
    folder = _scratch()
    # Made-up staged lines: good rows, a four-field row, a bad id and an overlong device id.
    lines = [
        "dev1\t5\t2024-03-15\tprimary\t1.2.3.4",
        "dev2\t\t2024-03-15\t\\N\t",
        "dev3\t5\t2024-03-15\tprimary",
        "dev4\tabc\t2024-03-15\tprimary\t1.2.3.4",
        "d" * 101 + "\t5\t2024-03-15\tprimary\t1.2.3.4",
    ]
    with gzip.open(f"{folder}/part.tsv.gz", "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    fields = [
        Field("device_id", "string", 100),
        Field("campaign_id", "int"),
        Field("event_date", "date"),
        Field("metadata", "string", 50),
        Field("ip_address", "string", 15),
    ]
    accepted, rejected = load_delimited(spark, folder, fields)
    good = sorted(tuple(r) for r in accepted.collect())
    assert good == [
        ("dev1", 5, dt.date(2024, 3, 15), "primary", "1.2.3.4"),
        ("dev2", None, dt.date(2024, 3, 15), None, None),
    ]
    reasons = sorted(r["reason"] for r in rejected.collect())
    assert reasons == ["bad campaign_id", "field count", "too long device_id"]


def test_single_csv_round_trip_keeps_awkward_text(spark):
    # Made-up audience rows with commas, quotes, padding, NULL, '' and the text NULL.
    rows = [
        ("a,b", 'say "hi"', "  padded  ", 0.5, dt.date(2024, 3, 4)),
        (None, "", "NULL", None, dt.date(2024, 3, 4)),
        ("line\nbreak", "ünï", "R1", 1.0, None),
    ]
    fields = [
        Field("device_id", "string"),
        Field("segment", "string"),
        Field("region", "string"),
        Field("score", "double"),
        Field("export_date", "date"),
    ]
    df = spark.createDataFrame(rows, schema_of(fields))
    folder = f"{_scratch()}/export_date=2024-03-04"
    path = export_csv_single(df, folder)
    files = [p for p in os.listdir(folder) if p.endswith(".gz")]
    assert len(files) == 1
    text = _gz_lines(Path(folder) / files[0])
    assert text[0] == "device_id,segment,region,score,export_date"
    back = sorted(map(tuple, read_csv(spark, path, schema_of(fields)).collect()), key=str)
    want = sorted([rows[0], (None, "", None, None, dt.date(2024, 3, 4)), rows[2]], key=str)
    assert back == want


def test_single_csv_fails_above_the_size_limit(spark):
    df = spark.createDataFrame([("x" * 1000,)], "device_id string")
    with pytest.raises(RuntimeError):
        export_csv_single(df, f"{_scratch()}/big", max_bytes=10)


def test_chunks_hold_a_header_and_bounded_rows(spark):
    df = spark.createDataFrame([(i, f"v{i}") for i in range(10)], "id long, v string").coalesce(1)
    target = f"{_scratch()}/chunks"
    export_tsv_chunked(df, target, lines=4)
    files = sorted(p for p in Path(target).iterdir() if p.name.endswith(".gz"))
    assert len(files) == 4
    for f in files:
        lines = _gz_lines(f)
        assert lines[0] == "id\tv" and 1 <= len(lines) - 1 <= 3
    back = read_tsv(spark, target, df.schema, header=True)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_plain_tsv_fails_on_a_tab_in_a_value(spark):
    df = spark.createDataFrame([("a\tb",)], "v string")
    with pytest.raises(Exception):
        export_tsv_plain(df, f"{_scratch()}/tsv")


def test_plain_tsv_has_no_header_and_empty_nulls(spark):
    df = spark.createDataFrame([(1, None, ""), (2, "x", " y ")], "id long, a string, b string")
    target = f"{_scratch()}/tsv"
    export_tsv_plain(df, target, single_file=True)
    files = [p for p in Path(target).iterdir() if p.name.endswith(".gz")]
    assert sorted(_gz_lines(files[0])) == ["1\t\t", "2\tx\t y "]


def test_add_column_if_missing_is_idempotent(spark):
    df = spark.createDataFrame([(1, "a")], "list_id long, list_name string")
    name = "lists_for_column_test"
    catalog.create_table_as(df, name, f"{_scratch()}/lists")
    assert catalog.add_column_if_missing(spark, name, "process_step", "VARCHAR(100)")
    assert not catalog.add_column_if_missing(spark, name, "process_step", "VARCHAR(100)")
    rows = spark.table(name).collect()
    assert rows[0]["process_step"] is None and spark.table(name).columns[-1] == "process_step"


def test_external_table_is_a_no_op_when_present(spark, sf0001):
    location = f"{sf0001}/device_signals.parquet"
    ddl = "device_id STRING, observation_ts TIMESTAMP_NTZ, observation_date DATE, grid_cell_id BIGINT, " \
          "source_type STRING, ip_address STRING, campaign_id BIGINT"
    a = catalog.external_table(spark, "observations_for_test", ddl, location)
    b = catalog.external_table(spark, "observations_for_test", ddl, location)
    assert a.count() == b.count() == spark.read.parquet(location).count()


def _signals(spark):
    t = dt.datetime(2024, 3, 15, 8, 0, 0)
    rows = [
        ("a", t, dt.date(2024, 3, 15), 1, "primary", None, None),
        ("a", t, dt.date(2024, 3, 15), 1, "primary", None, None),
        ("b", None, dt.date(2024, 3, 15), None, "primary", None, None),
        ("c", t, dt.date(2024, 3, 16), 2, "primary", None, None),
        ("d", t - dt.timedelta(days=2), dt.date(2024, 3, 16), 1, "primary", None, None),
    ]
    return spark.createDataFrame(
        rows,
        "device_id string, observation_ts timestamp_ntz, observation_date date, grid_cell_id long, "
        "source_type string, ip_address string, campaign_id long",
    )


def test_daily_run_skips_finished_days_and_force_rewrites(spark):
    out = _scratch()
    signals = _signals(spark)
    assert daily.daily_partition_run(signals, out, "2024-03-15")
    assert Path(out, "dt=2024-03-15", "_SUCCESS").exists()
    first = sorted(map(tuple, daily.read_day(spark, out, "2024-03-15").collect()), key=str)
    assert not daily.daily_partition_run(signals, out, "2024-03-15")
    assert daily.daily_partition_run(signals, out, "2024-03-15", force=True)
    again = sorted(map(tuple, daily.read_day(spark, out, "2024-03-15").collect()), key=str)
    assert first == again and len(first) == 2


def test_backfill_resumes_after_a_stop(spark):
    out = _scratch()
    signals = _signals(spark)
    daily.daily_partition_run(signals, out, "2024-03-15")
    assert daily.daily_backfill(signals, out) == [dt.date(2024, 3, 16)]
    assert daily.daily_backfill(signals, out) == []
    got = daily.read_backfill(spark, out).groupBy("observation_date").count().collect()
    assert sorted((r[0], r[1]) for r in got) == [(dt.date(2024, 3, 15), 2), (dt.date(2024, 3, 16), 2)]


def test_event_day_merge_is_exact_and_rerun_safe(spark):
    root = _scratch()
    signals = _signals(spark)
    daily.merge_arrival_days(signals, root, [dt.date(2024, 3, 15)])
    daily.merge_arrival_days(signals, root, [dt.date(2024, 3, 16)])
    assert daily.merge_arrival_days(signals, root, [dt.date(2024, 3, 15)]) == []
    got = {
        (r["event_date"], r["grid_cell_id"]): (r["unique_devices"], r["total_signals"])
        for r in daily.read_event_stats(spark, root).collect()
    }
    assert got == {
        (dt.date(2024, 3, 15), 1): (1, 2),
        (dt.date(2024, 3, 15), 2): (1, 1),
        (dt.date(2024, 3, 13), 1): (1, 1),
    }


def test_event_day_merge_replaces_a_partly_merged_day(spark):
    root = _scratch()
    signals = _signals(spark)
    daily.merge_arrival_days(signals, root, [dt.date(2024, 3, 15)])
    marker = Path(root, "_arrivals", "dt=2024-03-15", "_MERGED")
    marker.unlink()
    daily.merge_arrival_days(signals, root, [dt.date(2024, 3, 15)])
    row = daily.read_event_stats(spark, root).where(F.col("grid_cell_id") == 1).first()
    assert row["total_signals"] == 2


def test_scan_date_partition_reads_one_day(spark):
    from geoaudience.sources.files import scan_date_partition

    out = _scratch()
    daily.daily_backfill(_signals(spark), out)
    day = scan_date_partition(spark, out, "2024-03-16")
    assert sorted(r["grid_cell_id"] for r in day.collect()) == [1, 2]


def test_insert_by_position_binds_columns_by_order(spark):
    target = spark.createDataFrame([], "device_id string, record_count int")
    name = "positional_insert_test"
    catalog.create_table_as(target, name, f"{_scratch()}/t")
    rows = spark.createDataFrame([("d1", 3)], "x string, y int")
    catalog.insert_by_position(rows, name)
    catalog.insert_by_position(rows, name)
    assert [tuple(r) for r in spark.table(name).collect()] == [("d1", 3), ("d1", 3)]
    got = catalog.truncate_reload(spark.createDataFrame([("d2", 7)], "a string, b long"), name)
    assert [tuple(r) for r in got.collect()] == [("d2", 7)]


def test_bucketed_tables_join_without_a_shuffle(spark, sf0001):
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        folder = _scratch()
        signals = spark.read.parquet(f"{sf0001}/device_signals.parquet")
        cover = delivery.geofence_cover(spark.read.parquet(f"{sf0001}/target_locations.parquet"))
        s = catalog.save_bucketed(signals, "signals_bucketed_test", f"{folder}/s", "grid_cell_id", 8)
        c = catalog.save_bucketed(cover, "cover_bucketed_test", f"{folder}/c", "grid_cell_id", 8)
        joined = s.join(c.select("grid_cell_id", "location_id"), "grid_cell_id")
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            joined.explain()
        assert "Exchange" not in out.getvalue()
        want = signals.join(cover.select("grid_cell_id", "location_id"), "grid_cell_id").count()
        assert joined.count() == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)


def test_a_day_reads_only_its_partition(spark):
    path = f"{_scratch()}/signals"
    write_partitioned(_signals(spark), path, "observation_date")
    day = daily.day_rows(spark.read.parquet(path), "2024-03-15")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        day.explain(mode="formatted")
    plan = out.getvalue()
    assert "PartitionFilters: [isnotnull(observation_date" in plan and "2024-03-15" in plan
    assert day.count() == 3


def test_tsv_keeps_rows_of_nothing_but_nulls(spark, tmp_path):
    from geoaudience.sources.files import export_tsv_plain, read_tsv

    rows = spark.createDataFrame([(1, "a b "), (None, None), (None, " x"), (None, None)], "n long, t string")
    export_tsv_plain(rows, str(tmp_path / "out"))
    back = read_tsv(spark, str(tmp_path / "out"), rows.schema, header=False)
    assert sorted(map(str, back.collect())) == sorted(map(str, rows.collect()))
