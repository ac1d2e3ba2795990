"""Named SQL functions for analysts who write Spark SQL.

:func:`register_sql_functions` creates temporary SQL-bodied functions in the
session.  Their bodies are SQL expressions, so Catalyst inlines them into the
calling query and they run inside whole-stage code generation like any
built-in; one function may call another.  They compute the same values as the
Column functions in :mod:`geoaudience.functions`.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# name, signature, return type, body -- in dependency order.
SQL_FUNCTIONS = [
    (
        "calc_distance",
        "lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE",
        "DOUBLE",
        "12742000.0 * asin(sqrt(least("
        "pow(sin((lat2 - lat1) * 0.008726646259971648), 2) "
        "+ cos(lat1 * 0.017453292519943295) * cos(lat2 * 0.017453292519943295) "
        "* pow(sin((lon2 - lon1) * 0.008726646259971648), 2), 1.0)))",
    ),
    (
        "calc_distance_offset",
        "lat DOUBLE, lon DOUBLE, offset_lat INT, offset_lon INT, accuracy INT",
        "DOUBLE",
        "calc_distance(lat, lon, "
        "(floor(lat * power(10, accuracy)) + offset_lat + 0.5) / power(10, accuracy), "
        "(floor(lon * power(10, accuracy)) + offset_lon + 0.5) / power(10, accuracy))",
    ),
    (
        "proximity_score",
        "feet DOUBLE, context STRING, ref_date DATE",
        "INT",
        "CASE WHEN round(feet, 0) <= 65 THEN 3 ELSE 4 END",
    ),
    (
        "grid_encode",
        "lat DOUBLE, lon DOUBLE, offset_lat INT, offset_lon INT, accuracy INT",
        "BIGINT",
        "CASE WHEN lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT isnan(lat) AND NOT isnan(lon) "
        "AND least(CAST(floor(lat * power(10, accuracy)) AS BIGINT), CAST(90 * power(10, accuracy) AS BIGINT) - 1) "
        "+ offset_lat + CAST(90 * power(10, accuracy) AS BIGINT) BETWEEN 0 AND CAST(180 * power(10, accuracy) AS BIGINT) - 1 "
        "THEN (least(CAST(floor(lat * power(10, accuracy)) AS BIGINT), CAST(90 * power(10, accuracy) AS BIGINT) - 1) "
        "+ offset_lat + CAST(90 * power(10, accuracy) AS BIGINT)) * CAST(360 * power(10, accuracy) AS BIGINT) "
        "+ pmod(CAST(floor(lon * power(10, accuracy)) AS BIGINT) + offset_lon + CAST(180 * power(10, accuracy) AS BIGINT), "
        "CAST(360 * power(10, accuracy) AS BIGINT)) END",
    ),
    (
        "grid_circle_intersects",
        "lat DOUBLE, lon DOUBLE, offset_lat INT, offset_lon INT, accuracy INT, radius_m DOUBLE",
        "BOOLEAN",
        "calc_distance(lat, lon, "
        "least(greatest(degrees(atan2(sin(radians(lat)), cos(radians(lat)) * cos(radians("
        "least(greatest(lon, (floor(lon * power(10, accuracy)) + offset_lon) / power(10, accuracy)), "
        "(floor(lon * power(10, accuracy)) + offset_lon + 1) / power(10, accuracy)) - lon)))), "
        "(floor(lat * power(10, accuracy)) + offset_lat) / power(10, accuracy)), "
        "(floor(lat * power(10, accuracy)) + offset_lat + 1) / power(10, accuracy)), "
        "least(greatest(lon, (floor(lon * power(10, accuracy)) + offset_lon) / power(10, accuracy)), "
        "(floor(lon * power(10, accuracy)) + offset_lon + 1) / power(10, accuracy))) <= radius_m",
    ),
    (
        "resolve_grid",
        "grid_cell_id BIGINT, accuracy INT",
        "STRUCT<lat: DOUBLE, lon: DOUBLE>",
        "CASE WHEN grid_cell_id >= 0 AND grid_cell_id < CAST(180 * power(10, accuracy) AS BIGINT) "
        "* CAST(360 * power(10, accuracy) AS BIGINT) THEN named_struct("
        "'lat', ((grid_cell_id DIV CAST(360 * power(10, accuracy) AS BIGINT)) "
        "- CAST(90 * power(10, accuracy) AS BIGINT) + 0.5) / power(10, accuracy), "
        "'lon', (pmod(grid_cell_id, CAST(360 * power(10, accuracy) AS BIGINT)) "
        "- CAST(180 * power(10, accuracy) AS BIGINT) + 0.5) / power(10, accuracy)) END",
    ),
    (
        "ip_to_long",
        "ip STRING",
        "BIGINT",
        "CASE WHEN ip RLIKE '\\\\A([0-9]{1,3})\\\\.([0-9]{1,3})\\\\.([0-9]{1,3})\\\\.([0-9]{1,3})\\\\z' "
        "AND CAST(split(ip, '\\\\.')[0] AS BIGINT) <= 255 AND CAST(split(ip, '\\\\.')[1] AS BIGINT) <= 255 "
        "AND CAST(split(ip, '\\\\.')[2] AS BIGINT) <= 255 AND CAST(split(ip, '\\\\.')[3] AS BIGINT) <= 255 "
        "THEN CAST(split(ip, '\\\\.')[0] AS BIGINT) * 16777216 + CAST(split(ip, '\\\\.')[1] AS BIGINT) * 65536 "
        "+ CAST(split(ip, '\\\\.')[2] AS BIGINT) * 256 + CAST(split(ip, '\\\\.')[3] AS BIGINT) END",
    ),
    (
        "normalize_address",
        "raw STRING",
        "STRING",
        "upper(trim(regexp_replace(regexp_replace(regexp_replace(raw, '\\\\s+', ' '), '#\\\\s*', 'UNIT '), "
        "'\\\\.\\\\z', '')))",
    ),
]


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the temporary SQL functions; returns their names."""
    for name, params, returns, body in SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return [f[0] for f in SQL_FUNCTIONS]
