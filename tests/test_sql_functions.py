"""The named SQL functions agree with the Column functions on real rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from geoaudience.functions import geo
from geoaudience.functions.network import ipv4_number
from geoaudience.functions.sql import register_sql_functions
from geoaudience.functions.text import normalize_address


def test_sql_functions_match_column_functions(spark, sf001):
    register_sql_functions(spark)
    locs = spark.read.parquet(f"{sf001}/target_locations.parquet").where(F.col("lat").isNotNull())
    locs.createOrReplaceTempView("locs_for_sql_test")
    via_sql = spark.sql(
        """
        SELECT location_id,
               grid_encode(lat, lon, 1, -2, 4) AS g,
               calc_distance_offset(lat, lon, 1, -2, 4) AS d,
               grid_circle_intersects(lat, lon, 3, 3, 4, 91.44) AS hit,
               proximity_score(calc_distance_offset(lat, lon, 0, 0, 4) * 3.28084, 'x', current_date()) AS tier,
               resolve_grid(grid_encode(lat, lon, 0, 0, 4), 4) AS c,
               normalize_address(address_1) AS a
        FROM locs_for_sql_test
        """
    )
    row_ = geo.cell_row(F.col("lat")) + 3
    col_ = geo.cell_col(F.col("lon")) + 3
    via_columns = locs.select(
        "location_id",
        geo.cell_id(F.col("lat"), F.col("lon"), 4, 1, -2).alias("g"),
        geo.cell_center_distance_m(F.col("lat"), F.col("lon"), 1, -2).alias("d"),
        (geo.cell_rect_distance_m(F.col("lat"), F.col("lon"), row_, col_) <= 91.44).alias("hit"),
        geo.proximity_tier(geo.cell_center_distance_m(F.col("lat"), F.col("lon"), 0, 0)).alias("tier"),
        geo.cell_center(geo.cell_id(F.col("lat"), F.col("lon"))).alias("c"),
        normalize_address("address_1").alias("a"),
    )
    assert sorted(map(tuple, via_sql.collect())) == sorted(map(tuple, via_columns.collect()))


def test_ip_to_long_matches(spark, sf001):
    register_sql_functions(spark)
    ips = spark.read.parquet(f"{sf001}/device_signals.parquet").select("ip_address").distinct()
    ips.createOrReplaceTempView("ips_for_sql_test")
    via_sql = spark.sql("SELECT ip_address, ip_to_long(ip_address) AS n FROM ips_for_sql_test")
    via_columns = ips.select("ip_address", ipv4_number("ip_address").alias("n"))
    assert sorted(map(tuple, via_sql.collect()), key=str) == sorted(map(tuple, via_columns.collect()), key=str)
