"""Reference SQL (DuckDB dialect) for the queries in :mod:`geoaudience.plans.intake`."""

from __future__ import annotations

from geoaudience.plans.delivery_sql import haversine_sql

# A report with a latitude and longitude on the globe.
VALID_POSITION_SQL = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT isnan(lat) AND NOT isnan(lon)"

# One observation per distinct usable report.
PING_INGEST_SQL = f"""
SELECT device_id, ping_ts AS observation_ts, CAST(ping_ts AS DATE) AS observation_date,
       CAST(least(floor(lat * 1e4), 899999) + 900000 AS BIGINT) * 3600000
           + (CAST(floor(lon * 1e4) AS BIGINT) + 1800000) % 3600000 AS grid_cell_id,
       ip_address
FROM (SELECT DISTINCT device_id, ping_ts, lat, lon, ip_address FROM device_pings)
WHERE ping_ts IS NOT NULL AND {VALID_POSITION_SQL}
"""

# Devices that moved over 1,000 m faster than 300 m/s.
IMPOSSIBLE_TRAVEL_SQL = f"""
WITH places AS (
    SELECT DISTINCT device_id, ping_ts, lat, lon FROM device_pings WHERE ping_ts IS NOT NULL AND {VALID_POSITION_SQL}
),
steps AS (
    SELECT *, lag(ping_ts) OVER w AS ts0, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
    FROM places WINDOW w AS (PARTITION BY device_id ORDER BY ping_ts, lat, lon)
),
measured AS (
    SELECT device_id, {haversine_sql('lat0', 'lon0', 'lat', 'lon')} AS m,
           (epoch_us(ping_ts) - epoch_us(ts0)) / 1e6 AS seconds
    FROM steps
)
SELECT device_id, count(*) AS positions, count(*) FILTER (WHERE m > 1000 AND m > 300 * seconds) AS jumps,
       max(m) FILTER (WHERE m > 1000 AND m > 300 * seconds) AS longest_jump_m
FROM measured GROUP BY device_id HAVING jumps > 0
"""
