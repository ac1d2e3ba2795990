"""Job semantics on small hand-built tables with NULLs, ties and repeats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from geoaudience.functions import geo
from geoaudience.plans import campaigns, delivery, households, lists, parcels

SIGNAL_SCHEMA = (
    "device_id string, observation_ts timestamp_ntz, observation_date date, grid_cell_id long, "
    "source_type string, ip_address string, campaign_id long"
)
LOCATION_SCHEMA = (
    "location_id long, region_id long, list_id long, lat double, lon double, status int, "
    "location_name string, store_code string, address_1 string, address_2 string, city string, "
    "state string, zip string, region_name string"
)


def _ts(s):
    return dt.datetime.fromisoformat(s)


def _cell_of(spark, lat, lon):
    return spark.range(1).select(geo.cell_id(F.lit(lat), F.lit(lon)).alias("g")).first()["g"]


def _locations(spark):
    rows = [
        (1, 1, 10, 40.7, -74.0, 0, " Store A ", "S1", "1 Main St", None, " ny ", "NY", "10001", "East"),
        (2, 1, 10, 40.7, -74.0, 2, "store a", "S2", "1 Main St", "Apt 2", "ny", "NY", "10001", "East"),
        (3, 2, 11, 65.0, 10.0, 3, "Far North", "S3", None, None, "x", "NO", "0001", None),
        (4, 2, 11, 40.8, -74.1, 1, "Closed", "S4", None, None, "x", "NY", "1", "East"),
    ]
    return spark.createDataFrame(rows, LOCATION_SCHEMA)


def test_cover_is_not_clipped_at_high_latitude(spark):
    cover = delivery.geofence_cover(_locations(spark))
    north = cover.where(F.col("location_id") == 3)
    widest = north.agg(F.max(F.abs("offset_lon"))).first()[0]
    assert widest > 14
    assert cover.where(F.col("location_id") == 4).count() == 0
    names = {r[0] for r in cover.select("location_name").distinct().collect()}
    assert names == {"STORE A", "FAR NORTH"}


def test_first_visit_ties_go_to_lower_cell_and_null_time_last(spark):
    locs = _locations(spark).where(F.col("location_id") == 1)
    cover = delivery.geofence_cover(locs)
    cells = sorted(r[0] for r in cover.select("grid_cell_id").limit(3).collect())
    t = _ts("2024-03-05 10:00:00")
    rows = [
        ("d1", t, dt.date(2024, 3, 5), cells[2], "primary", None, None),
        ("d1", t, dt.date(2024, 3, 5), cells[1], "primary", None, None),
        ("d1", None, dt.date(2024, 3, 5), cells[0], "primary", None, None),
        ("d2", None, dt.date(2024, 3, 5), cells[0], "primary", None, None),
        ("d3", t, dt.date(2024, 3, 5), cells[0], "PRIMARY", None, None),
        ("d4", t, dt.date(2024, 2, 5), cells[0], "primary", None, None),
    ]
    signals = spark.createDataFrame(rows, SIGNAL_SCHEMA)
    got = {r["device_id"]: r for r in delivery.first_visits(signals, delivery.geofences(locs)).collect()}
    assert set(got) == {"d1", "d2"}
    assert got["d1"]["grid_cell_id"] == cells[1] and got["d1"]["observation_ts"] == t
    assert got["d2"]["observation_ts"] is None
    numbered = delivery.match_signals(signals, delivery.geofences(locs)).where(F.col("device_id") == "d1")
    order = [r["grid_cell_id"] for r in numbered.orderBy("visit_sequence").collect()]
    assert order == [cells[1], cells[2], cells[0]]


def test_rollup_tells_null_region_from_subtotal(spark):
    t = _ts("2024-03-05 10:00:00")
    visits = spark.createDataFrame(
        [
            ("d1", t, 1, 1, "A", "East", 3),
            ("d2", t, 1, 2, "B", None, 3),
            ("d2", t, 1, 3, None, None, 4),
        ],
        "device_id string, observation_ts timestamp_ntz, grid_cell_id long, location_id long, "
        "location_name string, region_name string, proximity_tier int",
    )
    rows = delivery.visit_rollup(visits).collect()
    keys = [(r["region_name"], r["location_name"], r["grouping_id"]) for r in rows]
    assert keys == [
        ("East", "A", 0),
        ("East", None, 1),
        (None, "B", 0),
        (None, None, 0),
        (None, None, 1),
        (None, None, 3),
    ]
    total = rows[-1]
    assert total["unique_devices"] == 2 and total["total_visits"] == 3


def test_visit_rollup_of_nothing_is_empty(spark):
    empty = spark.createDataFrame(
        [],
        "device_id string, observation_ts timestamp_ntz, grid_cell_id long, location_id long, "
        "location_name string, region_name string, proximity_tier int",
    )
    assert delivery.visit_rollup(empty).count() == 0


def test_null_in_suppression_list_suppresses_nobody(spark):
    visits = spark.createDataFrame(
        [(1, "a", 1, _ts("2024-03-01 00:00:00")), (1, None, 1, _ts("2024-03-01 00:00:00")),
         (1, "b", 1, _ts("2024-03-01 00:00:00")), (2, None, 1, _ts("2024-03-01 00:00:00"))],
        "campaign_id long, device_id string, location_id long, visit_ts timestamp_ntz",
    )
    segments = spark.createDataFrame(
        [(None, "suppressed", dt.date(2024, 3, 4), None, None), ("b", "suppressed", dt.date(2024, 3, 4), None, None)],
        "device_id string, segment string, week_start date, region string, score double",
    )
    got = {r[0]: r[1] for r in campaigns.visit_attribution(visits, segments).collect()}
    assert got == {1: 1, 2: 0}


def test_reach_counts_device_days_and_missing_metrics_stay_null(spark):
    camps = spark.createDataFrame(
        [(1, "one", "active", dt.date(2024, 1, 1), None), (2, "two", "active", dt.date(2024, 1, 1), None),
         (3, "three", "Active", dt.date(2024, 1, 1), None), (4, "four", "active", None, None)],
        "campaign_id long, campaign_name string, status string, start_date date, end_date date",
    )
    imps = spark.createDataFrame(
        [(1, dt.date(2024, 3, 1), "a", "mobile"), (1, dt.date(2024, 3, 2), "a", "Mobile")],
        "campaign_id long, impression_date date, device_id string, channel string",
    )
    visits = spark.createDataFrame([], "campaign_id long, device_id string, location_id long, visit_ts timestamp_ntz")
    segs = spark.createDataFrame([], "device_id string, segment string, week_start date, region string, score double")
    rows = {r["campaign_id"]: r for r in campaigns.campaign_performance(camps, imps, visits, segs, "2024-04-15").collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["total_reach"] == 2 and rows[1]["mobile_impressions"] == 1
    assert rows[2]["total_impressions"] is None and rows[2]["attributed_visits"] is None


def test_weekly_validation_of_empty_week_is_zeros(spark):
    segs = spark.createDataFrame([], "device_id string, segment string, week_start date, region string, score double")
    row = campaigns.weekly_validation(segs, "2024-03-11").collect()
    assert len(row) == 1
    assert row[0]["message"] == "Records: 0; seg_a: 0; seg_b: 0; seg_c: 0"


RECORD_SCHEMA = (
    "household_id long, parcel_id long, postal_code_ext string, zip5 string, zip4 string, zip2 string, "
    "state string, city string, address_1 string, address_2 string"
)


def test_postal_code_needs_whole_digit_parts(spark):
    recs = spark.createDataFrame(
        [
            (None, None, None, "12345", "6789", "01", "ny", "x", None, None),
            (None, None, "", "123456", "6789", "01", "ny", "x", None, None),
            (None, None, None, "12345\n", "6789", "01", "ny", "x", None, None),
            (None, None, "999", "12345", "6789", "01", "ny", "x", None, None),
        ],
        RECORD_SCHEMA,
    )
    got = [r["postal_code_ext"] for r in households.postal_code_extend(recs).collect()]
    assert got == ["12345678901", "", None, "999"]
    again = households.postal_code_extend(households.postal_code_extend(recs))
    assert [r["postal_code_ext"] for r in again.collect()] == got


def test_household_match_prefers_primary_and_smallest(spark):
    recs = spark.createDataFrame(
        [
            (None, None, "A", None, None, None, None, None, None, None),
            (None, None, "B", None, None, None, None, None, None, None),
            (5, None, "A", None, None, None, None, None, None, None),
            (None, None, None, None, None, None, None, None, None, None),
        ],
        RECORD_SCHEMA,
    )
    postal = spark.createDataFrame(
        [("A", 30, "supplementary"), ("A", 20, "primary"), ("B", 9, "supplementary"), ("B", 8, "supplementary"),
         ("B", None, "primary"), (None, 1, "primary")],
        "postal_code_ext string, household_id long, provider string",
    )
    out = households.household_match(recs, postal).collect()
    assert [r["household_id"] for r in out] == [20, 8, 5, None]


def test_mint_ids_start_after_largest_and_skip_empty_codes(spark):
    recs = spark.createDataFrame(
        [
            (None, None, "B", "00501", None, None, " ny ", "a", "1 Main", None),
            (None, None, "A", "x", None, None, "Ny", "b", "2 Oak", "Apt 1"),
            (None, None, "B", "00600", None, None, "nj", "c", "0 Elm", None),
            (None, None, "", "1", None, None, None, None, None, None),
            (7, None, "C", "1", None, None, None, None, None, None),
        ],
        RECORD_SCHEMA,
    )
    empty = spark.createDataFrame([], "postal_code_ext string, household_id long, provider string")
    got = {r["postal_code_ext"]: r for r in households.household_mint_ids(recs, empty).collect()}
    assert set(got) == {"A", "B"}
    assert got["A"]["household_id"] == 1 and got["B"]["household_id"] == 2
    assert got["B"]["zip5"] == 501 and got["A"]["zip5"] is None
    assert got["B"]["state"] == "NY" and got["B"]["address_primary"] == "0 ELM"


def test_list_status_sync_rules(spark):
    lst = spark.createDataFrame(
        [(1, "a", "PENDING", None, None), (2, "b", None, None, None), (3, "c", "OK", None, None),
         (4, "d", "ok", None, None)],
        "list_id long, list_name string, status string, load_date date, last_update date",
    )
    feed = spark.createDataFrame(
        [(1, "OK", None, None, _ts("2024-03-01 00:00:00")), (1, None, None, None, _ts("2024-03-01 00:00:00")),
         (2, "", None, None, _ts("2024-03-01 00:00:00")), (3, None, None, None, _ts("2024-03-01 00:00:00")),
         (4, "OK", None, None, _ts("2024-03-01 00:00:00")), (9, "OK", None, None, _ts("2024-03-01 00:00:00"))],
        "list_id long, status string, load_date date, last_update date, feed_ts timestamp_ntz",
    )
    once = lists.list_status_sync(lst, feed)
    got = [r["status"] for r in once.orderBy("list_id").collect()]
    assert got == ["OK", None, "OK", "OK"]
    twice = lists.list_status_sync(once, feed)
    assert [r["status"] for r in twice.orderBy("list_id").collect()] == got


def test_stale_lists_null_rules(spark):
    lst = spark.createDataFrame(
        [(1, "never loaded", "OK", None, None),
         (2, "loaded, no snapshot", "OK", dt.date(2024, 1, 1), dt.date(2024, 2, 1)),
         (3, "updated since", "OK", dt.date(2024, 1, 1), dt.date(2024, 2, 1))],
        "list_id long, list_name string, status string, load_date date, last_update date",
    )
    snap = spark.createDataFrame(
        [(3, "OK", None, dt.date(2024, 1, 15), _ts("2024-03-01 00:00:00"))],
        "list_id long, status string, load_date date, last_update date, feed_ts timestamp_ntz",
    )
    assert sorted(r["list_id"] for r in lists.stale_lists(lst, snap).collect()) == [1, 3]
    assert sorted(r["list_id"] for r in lists.stale_lists(lst, snap, skip_nulls=True).collect()) == [1, 2, 3]


def test_signal_parcels_returns_a_bounded_sample_of_candidates(spark, sf0001):
    signals = spark.read.parquet(f"{sf0001}/device_signals.parquet")
    parcel_table = spark.read.parquet(f"{sf0001}/parcels.parquet")
    candidates = parcels.signal_parcel_resolution(signals, parcel_table).select(
        "device_id", "observation_ts", "parcel_id", "distance_m"
    )
    sample = parcels.signal_parcels(signals, parcel_table).collect()
    n = candidates.count()
    assert len(sample) == min(100, n)
    pool = {}
    for r in candidates.collect():
        pool[tuple(r)] = pool.get(tuple(r), 0) + 1
    for r in sample:
        assert pool.get(tuple(r), 0) > 0
        pool[tuple(r)] -= 1


def test_resolve_location_equals_brute_force(spark, sf0001):
    signals = spark.read.parquet(f"{sf0001}/device_signals.parquet")
    parcel_table = spark.read.parquet(f"{sf0001}/parcels.parquet")
    got = {r["grid_cell_id"]: (r["parcel_id"], r["distance_m"]) for r in parcels.resolve_location(signals, parcel_table).collect()}
    cells = parcels.observed_cells(signals)
    pairs = cells.crossJoin(parcel_table.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    brute = (
        pairs.withColumn("d", geo.haversine_m("center_lat", "center_lon", "lat", "lon"))
        .where(F.col("d") <= 100.0)
        .groupBy("grid_cell_id")
        .agg(F.min(F.struct("d", "parcel_id")).alias("b"))
        .collect()
    )
    want = {r["grid_cell_id"]: (r["b"]["parcel_id"], r["b"]["d"]) for r in brute}
    assert got == want


def test_weekly_validation_with_bound_parameters_matches(spark, sf001):
    segs = spark.read.parquet(f"{sf001}/device_segments.parquet")
    segs.createOrReplaceTempView("segments_for_bound_test")
    bound = campaigns.weekly_validation_sql(spark, "segments_for_bound_test", "2024-03-11").collect()
    plain = campaigns.weekly_validation(segs, "2024-03-11").collect()
    assert bound == plain


def test_many_fences_are_joined_by_a_shuffle_with_the_same_matches(spark, sf0001):
    signals = spark.read.parquet(f"{sf0001}/device_signals.parquet")
    fences = delivery.geofences(spark.read.parquet(f"{sf0001}/target_locations.parquet"))
    primary = delivery.visit_signals(signals)
    small = delivery.join_geofences(primary, fences)
    large = delivery.join_geofences(primary, fences, broadcast_rows=10)
    assert sorted(map(tuple, small.collect()), key=str) == sorted(map(tuple, large.collect()), key=str)
    plan = large._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan


def test_signals_match_a_location_exactly_in_the_cells_of_its_cover(spark):
    spots = [(40.7, -74.0), (64.1, 21.9), (-33.9, 179.9999), (10.0, -180.0), (0.00001, 0.00001), (85.0, 180.0)]
    locs = spark.createDataFrame(
        [(i, 1, 1, lat, lon, 0, f"s{i}", "c", "a", None, "x", "Y", "1", "r") for i, (lat, lon) in enumerate(spots)],
        _locations(spark).schema,
    )
    cover = delivery.geofence_cover(locs)
    # Every covered cell, its neighbours, and ids outside the grid.
    near = cover.select(F.explode(F.array(*[F.col("grid_cell_id") + d for d in (-3_600_000, -1, 0, 1, 3_600_000)])))
    cells = near.distinct().union(spark.createDataFrame([(-1,), (0,), (1 << 60,)], "c long")).toDF("grid_cell_id")
    signals = cells.select(F.lit("d").alias("device_id"), F.lit(None).cast("timestamp_ntz").alias("observation_ts"), "grid_cell_id")
    columns = ["grid_cell_id", "location_id", "proximity_tier"]
    got = delivery.join_geofences(signals, delivery.geofences(locs)).select(*columns).collect()
    want = cover.select(*columns).collect()
    assert len(want) > 1000 and sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_dwell_sessions_stitch_across_hours(spark):
    locs = _locations(spark).where(F.col("location_id") == 1)
    cover = delivery.geofence_cover(locs)
    cell = cover.orderBy("grid_cell_id").first()["grid_cell_id"]
    times = ["2024-03-05 10:50:00", "2024-03-05 11:10:00", "2024-03-05 11:55:00", "2024-03-05 12:20:00",
             "2024-03-05 12:20:00", "2024-03-05 14:00:00"]
    rows = [("d1", _ts(t), dt.date(2024, 3, 5), cell, "primary", None, None) for t in times]
    rows.append(("d1", None, dt.date(2024, 3, 5), cell, "primary", None, None))
    got = sorted(
        (r["session_start"], r["session_end"], r["signals"], r["dwell_seconds"])
        for r in delivery.dwell_sessions(spark.createDataFrame(rows, SIGNAL_SCHEMA), delivery.geofences(locs)).collect()
    )
    assert got == [
        (_ts(times[0]), _ts(times[1]), 2, 1200),
        (_ts(times[2]), _ts(times[3]), 3, 1500),
        (_ts(times[5]), _ts(times[5]), 1, 0),
    ]
