"""Building blocks checked against brute-force versions on hand-built rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from geoaudience.operators.components import connected_components, with_component_size
from geoaudience.operators.geofence import expand_to_cells
from geoaudience.operators.joins import BROADCAST_ROWS_SETTING, fits_broadcast
from geoaudience.operators.sequence import second_bucket, number_globally, number_within
from geoaudience.operators.updates import fill_from, update_where


def _rect_distance(lat, lon, r, c, s=10_000):
    near_lat = min(max(lat, r / s), (r + 1) / s)
    near_lon = min(max(lon, c / s), (c + 1) / s)
    rad = math.pi / 180
    a = math.sin((near_lat - lat) * rad / 2) ** 2 + math.cos(lat * rad) * math.cos(near_lat * rad) * math.sin(
        (near_lon - lon) * rad / 2
    ) ** 2
    return 12_742_000 * math.asin(math.sqrt(min(a, 1.0)))


def _cell(r, c, s=10_000):
    return (r + 90 * s) * 360 * s + (c + 180 * s) % (360 * s)


def test_expand_to_cells_equals_brute_force(spark):
    rng = random.Random(3)
    points = [(i, rng.uniform(-60, 60), rng.uniform(-179.9, 179.9)) for i in range(20)]
    points += [(100, 65.0, 10.0), (101, 63.9, -150.2), (102, -41.3, 174.8), (103, 12.5, 179.99995)]
    points += [(104, None, 1.0)]
    df = spark.createDataFrame(points, "location_id long, lat double, lon double")
    got = {
        (r["location_id"], r["grid_cell_id"])
        for r in expand_to_cells(df).select("location_id", "grid_cell_id").collect()
    }
    want = set()
    for pid, lat, lon in points:
        if lat is None:
            continue
        r0, c0 = math.floor(lat * 10_000), math.floor(lon * 10_000)
        for dr in range(-40, 41):
            for dc in range(-40, 41):
                if _rect_distance(lat, lon, r0 + dr, c0 + dc) <= 91.44:
                    want.add((pid, _cell(r0 + dr, c0 + dc)))
    assert got == want


def test_number_within_equals_row_number(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{i % 17}"
        ts = None if i % 97 == 0 else f"2024-03-{1 + i % 5:02d} {i % 24:02d}:{i % 60:02d}:{(i * 7) % 60:02d}"
        rows.append((key, i % 4, ts, rng.randint(0, 3)))
    df = spark.createDataFrame(rows, "k string, loc int, ts string, cell int").withColumn(
        "ts", F.col("ts").cast("timestamp_ntz")
    )
    order = [F.col("ts").asc_nulls_last(), F.col("cell").asc()]
    got = number_within(df, ["k", "loc"], order, second_bucket(F.col("ts")), "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k", "loc").orderBy(*order)))
    cols = ["k", "loc", "ts", "cell", "n"]
    assert sorted(map(tuple, got.select(cols).collect()), key=str) == sorted(
        map(tuple, want.select(cols).collect()), key=str
    )


def test_number_globally_gap_free_and_stable(spark):
    codes = [f"{(i * 7919) % 100000:05d}" for i in range(2000)]
    df = spark.createDataFrame([(c,) for c in set(codes)], "code string")
    first = {r["code"]: r["id"] for r in number_globally(df.repartition(7), [F.col("code")], "id").collect()}
    second = {r["code"]: r["id"] for r in number_globally(df.repartition(3), [F.col("code")], "id").collect()}
    assert first == second
    assert sorted(first.values()) == list(range(1, len(first) + 1))
    assert [c for c, _ in sorted(first.items(), key=lambda kv: kv[1])] == sorted(first)


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}
    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_connected_components_equal_union_find(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(0, 60)]  # a long chain
    edges += [(1000, 1000 + k) for k in range(1, 200)]  # a hub
    edges += [(500 + i, 500 + (i + 1) % 30) for i in range(30)]  # a cycle
    edges += [(rng.randint(2000, 2300), rng.randint(2000, 2300)) for _ in range(250)]  # random
    edges += [(3000, 3000)]  # a self loop
    isolated = [4000, 4001]
    df = spark.createDataFrame(edges, "src long, dst long")
    nodes = spark.createDataFrame([(n,) for n in isolated] + [(a,) for a, _ in edges], "node long")
    got = {
        r["node"]: (r["root"], r["size"])
        for r in with_component_size(connected_components(df, nodes)).collect()
    }
    assert got == _union_find(edges, isolated + [a for a, _ in edges])


def test_update_where_keeps_unselected_rows(spark):
    df = spark.createDataFrame([(1, "a", True), (2, "b", False), (3, "c", None)], "id int, s string, p boolean")
    out = update_where(df, "s", F.lit("x"), F.col("p")).orderBy("id").collect()
    assert [r["s"] for r in out] == ["x", "b", "c"]


def test_fill_from_takes_smallest_and_never_multiplies(spark):
    target = spark.createDataFrame(
        [(1, "k1", None), (2, "k1", 7), (3, "k2", None), (4, None, None), (5, "k3", None)],
        "id int, key string, v long",
    )
    lookup = spark.createDataFrame(
        [("k1", 30), ("k1", 20), ("k1", None), ("k2", 5), (None, 1)], "key string, val long"
    )
    out = fill_from(target, "key", "v", lookup, "key", "val").orderBy("id").collect()
    assert [r["v"] for r in out] == [20, 7, 5, None, None]


def test_broadcast_row_cap_follows_the_session(spark):
    df = spark.range(5)
    assert fits_broadcast(df)
    spark.conf.set(BROADCAST_ROWS_SETTING, "3")
    try:
        assert not fits_broadcast(df)
        assert fits_broadcast(df, max_rows=10)
    finally:
        spark.conf.unset(BROADCAST_ROWS_SETTING)
