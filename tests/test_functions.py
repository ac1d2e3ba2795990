"""Column functions on hand-built rows, including edge cases."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from geoaudience.functions import geo
from geoaudience.functions.network import ipv4_number
from geoaudience.functions.text import address_type, full_match, normalize_address, street_number, strip_digits


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "a,b,metres",
    [
        ((0.0, 0.0), (0.0, 0.0), 0.0),
        ((0.0, 0.0), (1.0, 0.0), 111194.927),
        ((0.0, 0.0), (0.0, 180.0), 20015086.796),
        ((0.0, 179.9999), (0.0, -179.9999), 22.239),
    ],
)
def test_haversine(spark, a, b, metres):
    got = _one(spark, geo.haversine_m(F.lit(a[0]), F.lit(a[1]), F.lit(b[0]), F.lit(b[1])))
    assert got == pytest.approx(metres, abs=1e-3)


@pytest.mark.parametrize("feet,tier", [(65.0, 3), (65.49, 3), (65.5, 4), (None, 4)])
def test_proximity_tier_rounds_feet(spark, feet, tier):
    metres = None if feet is None else feet / geo.FEET_PER_METRE
    assert _one(spark, geo.proximity_tier(F.lit(metres).cast("double"))) == tier


def test_cell_id_examples(spark):
    assert _one(spark, geo.cell_id(F.lit(0.00005), F.lit(0.00005))) == 3240001800000
    assert _one(spark, geo.cell_id(F.lit(-0.00005), F.lit(-0.00005))) == 3239998199999
    assert _one(spark, geo.cell_id(F.lit(None).cast("double"), F.lit(1.0))) is None
    assert _one(spark, geo.cell_id(F.lit(91.0), F.lit(1.0))) is None
    top = _one(spark, geo.cell_id(F.lit(90.0), F.lit(0.0)))
    assert top is not None and top // (360 * 10**4) == 180 * 10**4 - 1


def test_cell_center_inverts_cell_id(spark):
    rng = random.Random(7)
    pts = [(rng.uniform(-89.9, 89.9), rng.uniform(-180, 179.9999)) for _ in range(500)]
    pts += [(64.5, 179.99995), (-33.9, -179.99995), (0.0, 0.0)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    cid = geo.cell_id(F.col("lat"), F.col("lon"))
    back = df.select(cid.alias("g")).select("g", geo.cell_center(F.col("g")).alias("c"))
    again = back.select("g", geo.cell_id(F.col("c.lat"), F.col("c.lon")).alias("g2"))
    assert again.where(F.col("g") != F.col("g2")).count() == 0
    assert _one(spark, geo.cell_center(F.lit(-1).cast("long"))["lat"]) is None


@pytest.mark.parametrize(
    "ip,number",
    [
        ("1.2.3.4", 16909060),
        ("255.255.255.255", 4294967295),
        ("0.0.0.0", 0),
        ("1.2.3", None),
        ("1.2.3.256", None),
        ("", None),
        (" 1.2.3.4", None),
        ("1.2.3.4 ", None),
        ("+1.2.3.4", None),
        ("1..2.3", None),
        ("1.2.3.4\n", None),
        ("2001:0db8:006e::0015", None),
    ],
)
def test_ipv4_number(spark, ip, number):
    assert _one(spark, ipv4_number(F.lit(ip))) == number


# Made-up address text covering each class and cleaning rule.
ADDRESS_CASES = [
    ("12  Main   St.", "12 MAIN ST", "SINGLE_FAMILY", "12", ""),
    ("12 Main St. ", "12 MAIN ST.", "SINGLE_FAMILY", "12", ""),
    ("12B Oak Ave apt #4", "12B OAK AVE APT UNIT 4", "APARTMENT", "12B", "B"),
    ("5 Oak Ave Apt. 4", "5 OAK AVE APT. 4", "SINGLE_FAMILY", "5", ""),
    ("5 Oak Ave Apt B", "5 OAK AVE APT B", "SINGLE_FAMILY", "5", ""),
    ("7 Elm St # 4", "7 ELM ST UNIT 4", "SINGLE_FAMILY", "7", ""),
    ("7 Elm St Suite 200", "7 ELM ST SUITE 200", "SUITE", "7", ""),
    ("7 Elm St Ste 2 Apt 3", "7 ELM ST STE 2 APT 3", "APARTMENT", "7", ""),
    ("1 United Ave", "1 UNITED AVE", "UNIT", "1", ""),
    ("po box 55", "PO BOX 55", "PO_BOX", "po", "po"),
    ("P.O. Box 5", "P.O. BOX 5", "SINGLE_FAMILY", "P.O.", "P.O."),
    (" 9 Pine Rd Unit C", "9 PINE RD UNIT C", "UNIT", "", ""),
    ("3 Straße\tWay", "3 STRASSE WAY", "SINGLE_FAMILY", "3", ""),
]


def test_address_rules(spark):
    df = spark.createDataFrame([(c[0],) for c in ADDRESS_CASES], "raw string")
    out = df.select(
        "raw",
        normalize_address("raw").alias("clean"),
        address_type("raw").alias("kind"),
        street_number("raw").alias("num"),
        strip_digits(street_number("raw")).alias("alpha"),
    ).collect()
    got = {r["raw"]: (r["raw"], r["clean"], r["kind"], r["num"], r["alpha"]) for r in out}
    for case in ADDRESS_CASES:
        assert got[case[0]] == case


def test_full_match_is_whole_string(spark):
    df = spark.createDataFrame([("12345",), ("123456",), ("12345\n",), (" 12345",), (None,)], "z string")
    got = [r[0] for r in df.select(full_match("z", "[0-9]{5}")).collect()]
    assert got == [True, False, False, False, None]


def test_half_widths_cover_high_latitudes(spark):
    n_lat, n_lon = geo.half_widths(F.lit(64.0), F.lit(91.44))
    row = spark.range(1).select(n_lat.alias("a"), n_lon.alias("b")).first()
    assert row["a"] >= math.ceil(91.44 / 11.1195) + 1
    assert row["b"] >= math.ceil(91.44 / (11.1195 * math.cos(math.radians(64.0)))) + 1


def test_only_a_period_at_the_very_end_is_dropped(spark):
    from geoaudience.functions.text import normalize_address

    row = spark.createDataFrame([("1 main.\u0085", "2 st.")], "a string, b string")
    assert tuple(row.select(normalize_address("a"), normalize_address("b")).first()) == ("1 MAIN.\u0085", "2 ST")


def test_cells_of_fine_grids_decode_exactly(spark):
    from pyspark.sql import functions as F

    from geoaudience.functions.geo import cell_center

    s = 10**6
    cell = (10_250_000 + 90 * s) * 360 * s + 360 * s - 1
    centre = spark.range(1).select(cell_center(F.lit(cell), 6).alias("c")).first().c
    assert (round(centre.lat, 7), round(centre.lon, 7)) == (10.2500005, 179.9999995)
