"""Reference SQL (DuckDB dialect) for the queries in :mod:`geoaudience.plans.visits`."""

from __future__ import annotations

from geoaudience.plans.delivery_sql import MATCH_SIGNALS_SQL, haversine_sql
from geoaudience.plans.intake_sql import VALID_POSITION_SQL
from geoaudience.plans.signals_sql import CELL_CENTERS_SQL, HOME_CELL_SQL

# Every visit with the nearest position of its device on that day.
VISIT_RECONCILIATION_SQL = f"""
WITH places AS (SELECT location_id, lat, lon FROM target_locations WHERE {VALID_POSITION_SQL}),
pings AS (SELECT device_id, CAST(ping_ts AS DATE) AS day, lat, lon FROM device_pings WHERE {VALID_POSITION_SQL}),
visits AS (SELECT *, row_number() OVER () AS n FROM store_visits),
nearest AS (
    SELECT v.n, count(DISTINCT t.location_id) AS places, count(p.day) AS pings,
           min({haversine_sql('t.lat', 't.lon', 'p.lat', 'p.lon')}) AS m
    FROM visits v LEFT JOIN places t USING (location_id)
    LEFT JOIN pings p ON p.device_id = v.device_id AND p.day = CAST(v.visit_ts AS DATE)
    GROUP BY v.n
)
SELECT campaign_id, device_id, location_id, visit_ts,
       CASE WHEN device_id IS NULL OR places = 0 THEN 'unlocatable' WHEN m <= 91.44 THEN 'confirmed'
            WHEN pings > 0 THEN 'elsewhere' ELSE 'no_ping' END AS verdict,
       CASE WHEN device_id IS NOT NULL AND m <= 91.44 THEN m END AS distance_m
FROM visits JOIN nearest USING (n)
"""

# All matches of all days, also those without a time.
_ALL_MATCHES_SQL = MATCH_SIGNALS_SQL.replace("2024-03-01", "1900-01-01").replace("2024-03-31", "2999-12-31")

# Home distances of each location's visitors.
STORE_CATCHMENT_SQL = f"""
WITH visitors AS (
    SELECT DISTINCT location_id, device_id FROM ({_ALL_MATCHES_SQL})
    WHERE device_id <> '00000000-0000-0000-0000-000000000000'
),
far AS (
    SELECT v.location_id, {haversine_sql('t.lat', 't.lon', 'c.center_lat', 'c.center_lon')} AS m
    FROM visitors v JOIN target_locations t USING (location_id) JOIN ({HOME_CELL_SQL}) h USING (device_id)
    JOIN ({CELL_CENTERS_SQL}) c ON c.grid_cell_id = h.home_cell_id AND c.center_lat IS NOT NULL
)
SELECT location_id, count(*) AS visitors, quantile_disc(m, 0.5) AS median_m, quantile_disc(m, 0.8) AS p80_m
FROM far GROUP BY location_id
"""

# Devices in common for every pair of locations.
STORE_CROSS_VISITS_SQL = f"""
WITH visitors AS (
    SELECT DISTINCT location_id, device_id FROM ({_ALL_MATCHES_SQL})
    WHERE device_id <> '00000000-0000-0000-0000-000000000000'
),
totals AS (SELECT location_id, count(*) AS n FROM visitors GROUP BY location_id)
SELECT a.location_id AS location_1, b.location_id AS location_2, count(*) AS shared_visitors,
       any_value(t.n) AS visitors_1, any_value(u.n) AS visitors_2
FROM visitors a JOIN visitors b ON a.device_id = b.device_id AND a.location_id < b.location_id
JOIN totals t ON t.location_id = a.location_id JOIN totals u ON u.location_id = b.location_id
GROUP BY 1, 2
"""

# First sighting per device, nearest store and day, for each campaign seen by then.
STORE_VISIT_BUILD_SQL = f"""
WITH stores AS (SELECT location_id, lat, lon FROM target_locations WHERE status IN (0, 2, 3, 5) AND {VALID_POSITION_SQL}),
pings AS (SELECT DISTINCT device_id, ping_ts, lat, lon FROM device_pings WHERE ping_ts IS NOT NULL AND {VALID_POSITION_SQL}),
near AS (
    SELECT p.device_id, p.ping_ts, p.lat, p.lon, s.location_id, {haversine_sql('p.lat', 'p.lon', 's.lat', 's.lon')} AS m
    FROM pings p JOIN stores s ON s.lat BETWEEN p.lat - 0.001 AND p.lat + 0.001
),
visits AS (
    SELECT device_id, location_id, CAST(ping_ts AS DATE) AS day, min(ping_ts) AS visit_ts
    FROM (SELECT device_id, ping_ts, arg_min(location_id, (m, location_id)) AS location_id
          FROM near WHERE m <= 91.44 GROUP BY device_id, ping_ts, lat, lon)
    GROUP BY 1, 2, 3
)
SELECT DISTINCT i.campaign_id, v.device_id, v.location_id, v.visit_ts
FROM visits v JOIN impressions i ON i.device_id = v.device_id AND i.impression_date <= v.day
WHERE i.campaign_id IS NOT NULL
"""
