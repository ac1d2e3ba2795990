"""Reference SQL (DuckDB dialect) for the parcel queries in :mod:`geoaudience.plans.parcels`.

The nearest parcel is found by brute force over all cell and parcel pairs
whose latitudes are within 0.001 degrees (more than 100 m apart otherwise).
"""

from __future__ import annotations

from geoaudience.plans.delivery_sql import haversine_sql

# Each valid observed cell with its nearest parcel within 100 m.
RESOLVE_LOCATION_SQL = f"""
SELECT grid_cell_id, arg_min(parcel_id, (d, parcel_id)) AS parcel_id, min(d) AS distance_m
FROM (
    SELECT c.grid_cell_id, p.parcel_id, {haversine_sql('c.clat', 'c.clon', 'p.lat', 'p.lon')} AS d
    FROM (SELECT grid_cell_id,
                 (floor(grid_cell_id / 3600000) - 900000 + 0.5) / 1e4 AS clat,
                 (grid_cell_id % 3600000 - 1800000 + 0.5) / 1e4 AS clon
          FROM (SELECT DISTINCT grid_cell_id FROM device_signals
                WHERE grid_cell_id >= 0 AND grid_cell_id < 6480000000000)) c
    JOIN parcels p ON abs(c.clat - p.lat) < 0.001
    WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL AND p.parcel_id IS NOT NULL
)
WHERE d <= 100.0
GROUP BY grid_cell_id
"""

_RESOLVED = f"""
SELECT s.device_id, s.observation_ts, s.observation_date, s.grid_cell_id, r.parcel_id, r.distance_m
FROM device_signals s JOIN ({RESOLVE_LOCATION_SQL}) r ON r.grid_cell_id = s.grid_cell_id
WHERE s.source_type = 'primary'
"""

# Every primary signal with its cell's parcel.
SIGNAL_PARCEL_RESOLUTION_SQL = f"""
SELECT device_id, observation_ts, grid_cell_id, parcel_id, distance_m FROM ({_RESOLVED})
"""

# Devices and signals per parcel.
PARCEL_DEVICE_COUNTS_SQL = f"""
SELECT parcel_id, count(DISTINCT device_id) AS devices, count(*) AS signals,
       min(observation_ts) AS first_seen, max(observation_ts) AS last_seen
FROM ({_RESOLVED}) GROUP BY parcel_id
"""

# Devices linked to households through parcels.
DEVICE_HOUSEHOLDS_SQL = f"""
SELECT r.device_id, p.household_id, count(*) AS signals, count(DISTINCT r.parcel_id) AS parcels,
       count(DISTINCT r.observation_date) AS days
FROM ({_RESOLVED}) r JOIN parcels p ON p.parcel_id = r.parcel_id
WHERE p.household_id IS NOT NULL
GROUP BY 1, 2
"""

# The signal table read through the catalog.
REGISTER_OBSERVATION_TABLE_SQL = "SELECT * FROM device_signals"

# Households with at least one device of two or more resolved signals.
HOUSEHOLD_AUDIENCE_SQL = f"""
SELECT household_id, count(*) AS devices, CAST(sum(signals) AS BIGINT) AS signals, max(days) AS max_device_days
FROM ({DEVICE_HOUSEHOLDS_SQL}) WHERE signals >= 2 AND days >= 1
GROUP BY household_id
"""
