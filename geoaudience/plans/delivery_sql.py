"""Reference SQL (DuckDB dialect) for the delivery queries.

Each constant states what a query in :mod:`geoaudience.plans.delivery`
returns, over the input tables registered as views under their own names.
The tests run both and compare the results.
"""

from __future__ import annotations


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Haversine metres on a sphere of diameter 12,742,000 m, in the sin^2 form."""
    return (
        f"(12742000.0 * asin(sqrt(least("
        f"pow(sin(({lat2} - {lat1}) * 0.008726646259971648), 2)"
        f" + cos({lat1} * 0.017453292519943295) * cos({lat2} * 0.017453292519943295)"
        f" * pow(sin(({lon2} - {lon1}) * 0.008726646259971648), 2), 1.0))))"
    )


def upper_sql(expr: str) -> str:
    """Full Unicode upper-casing: 'ß' becomes 'SS' as in Spark."""
    return f"upper(replace({expr}, 'ß', 'ss'))"


def cells_within_sql(points: str, radius: str = "91.44") -> str:
    """Rows of ``points`` (with lat, lon) times every accuracy-4 cell within ``radius`` metres.

    Adds r, c (row and unwrapped column), offset_lat, offset_lon, grid_cell_id
    and center_m (distance to the cell centre).
    """
    return f"""
    SELECT *,
        (r + 900000) * 3600000 + (((c + 1800000) % 3600000) + 3600000) % 3600000 AS grid_cell_id
    FROM (
        SELECT *, {haversine_sql('lat', 'lon', '(r + 0.5) / 1e4', '(c + 0.5) / 1e4')} AS center_m,
               {haversine_sql('lat', 'lon', 'least(greatest(lat, r / 1e4), (r + 1) / 1e4)',
                              'least(greatest(lon, c / 1e4), (c + 1) / 1e4)')} AS edge_m
        FROM (
            SELECT *, r0 + offset_lat AS r, c0 + offset_lon AS c
            FROM (
                SELECT *, unnest(range(-nlon, nlon + 1)) AS offset_lon
                FROM (
                    SELECT *, unnest(range(-nlat, nlat + 1)) AS offset_lat
                    FROM (
                        SELECT *,
                            CAST(floor(lat * 1e4) AS BIGINT) AS r0,
                            CAST(floor(lon * 1e4) AS BIGINT) AS c0,
                            CAST(ceil(CAST({radius} AS DOUBLE) / 11.119492664455874) AS BIGINT) + 1 AS nlat,
                            CAST(ceil(CAST({radius} AS DOUBLE) / (11.119492664455874
                                * cos(least(abs(lat), 90.0) * 0.017453292519943295))) AS BIGINT) + 1 AS nlon
                        FROM ({points}) AS p
                        WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
                    )
                )
            )
        )
    )
    WHERE edge_m <= CAST({radius} AS DOUBLE) AND r + 900000 >= 0 AND r + 900000 < 1800000
    """


# Every eligible location expanded to the cells its 91.44 m circle touches.
GEOFENCE_COVER_SQL = f"""
SELECT location_id, grid_cell_id,
       CAST(offset_lat AS INTEGER) AS offset_lat, CAST(offset_lon AS INTEGER) AS offset_lon,
       region_id, list_id, {upper_sql("trim(location_name)")} AS location_name, store_code,
       {upper_sql("trim(coalesce(address_1, '') || ' ' || coalesce(address_2, ''))")} AS full_address,
       {upper_sql("trim(city)")} AS city, state, zip, region_name,
       CAST(CASE WHEN round(center_m * 3.28084) <= 65 THEN 3 ELSE 4 END AS INTEGER) AS proximity_tier,
       CAST(2 AS INTEGER) AS visit_flag
FROM ({cells_within_sql("SELECT * FROM target_locations WHERE status IN (0, 2, 3, 5)")})
"""

_MATCHES_BODY = f"""
SELECT s.device_id, s.observation_ts, s.grid_cell_id, g.location_id, g.location_name,
       g.region_name, g.proximity_tier
FROM device_signals s JOIN ({GEOFENCE_COVER_SQL}) g ON s.grid_cell_id = g.grid_cell_id
WHERE s.source_type = 'primary'
"""

_WINDOW = "s.observation_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'"

# Primary signals in the March window joined to the cover, numbered per device and location.
MATCH_SIGNALS_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY device_id, location_id
              ORDER BY observation_ts NULLS LAST, grid_cell_id) AS INTEGER) AS visit_sequence
FROM ({_MATCHES_BODY} AND {_WINDOW})
"""

# The first match per device and location.
FIRST_VISITS_SQL = f"""
SELECT device_id, observation_ts, grid_cell_id, location_id, location_name, region_name, proximity_tier
FROM ({MATCH_SIGNALS_SQL}) WHERE visit_sequence = 1
"""

# Visits by region and store with subtotals and a total.
VISIT_ROLLUP_SQL = f"""
SELECT region_name, location_name,
       CAST(GROUPING(region_name, location_name) AS INTEGER) AS grouping_id,
       count(DISTINCT device_id) AS unique_devices, count(*) AS total_visits,
       min(observation_ts) AS first_visit, max(observation_ts) AS last_visit
FROM ({FIRST_VISITS_SQL})
GROUP BY ROLLUP (region_name, location_name)
"""

# The delivery audience, tagged by source.
CAMPAIGN_AUDIENCE_SQL = f"""
SELECT device_id, 'visit_based' AS source FROM ({FIRST_VISITS_SQL})
UNION ALL
SELECT device_id, segment AS source FROM device_segments WHERE segment IN ('ip_matched', 'lookalike')
"""

# One row per audience device with its sorted sources.
AUDIENCE_SOURCES_SQL = f"""
SELECT device_id, list_sort(list_distinct(list(source))) AS sources, count(*) AS row_count
FROM ({CAMPAIGN_AUDIENCE_SQL}) WHERE device_id IS NOT NULL GROUP BY device_id
"""

# Distinct visitors and matches per location and day over the whole history.
LOCATION_DAILY_VISITORS_SQL = f"""
SELECT location_id, CAST(observation_ts AS DATE) AS visit_date,
       count(DISTINCT device_id) AS visitors, count(*) AS signals
FROM ({_MATCHES_BODY}) WHERE observation_ts IS NOT NULL
GROUP BY 1, 2
"""

# First-to-last matched signal time per device, location and day.
DEVICE_DWELL_SQL = f"""
SELECT device_id, location_id, CAST(observation_ts AS DATE) AS visit_date,
       min(observation_ts) AS first_ts, max(observation_ts) AS last_ts,
       (epoch_us(max(observation_ts)) - epoch_us(min(observation_ts))) // 1000000
           AS dwell_seconds,
       count(*) AS signals
FROM ({_MATCHES_BODY}) WHERE observation_ts IS NOT NULL
GROUP BY 1, 2, 3
"""

# Distinct visit days and matches per device and location in the March window.
VISIT_FREQUENCY_SQL = f"""
SELECT device_id, location_id, count(DISTINCT CAST(observation_ts AS DATE)) AS visit_days,
       count(*) AS signals, min(observation_ts) AS first_visit, max(observation_ts) AS last_visit
FROM ({_MATCHES_BODY} AND {_WINDOW}) WHERE observation_ts IS NOT NULL
GROUP BY device_id, location_id
"""

# Visit sessions: matches no more than 30 minutes apart, per device and location.
DWELL_SESSIONS_SQL = f"""
WITH m AS (SELECT device_id, location_id, observation_ts FROM ({_MATCHES_BODY}) WHERE observation_ts IS NOT NULL),
flagged AS (
    SELECT *, CASE WHEN lag(observation_ts) OVER w IS NULL
                     OR epoch_us(observation_ts) - epoch_us(lag(observation_ts) OVER w) > 1800000000
                   THEN 1 ELSE 0 END AS new_session
    FROM m WINDOW w AS (PARTITION BY device_id, location_id ORDER BY observation_ts)
),
numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY device_id, location_id ORDER BY observation_ts
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM flagged
)
SELECT device_id, location_id, min(observation_ts) AS session_start, max(observation_ts) AS session_end,
       (epoch_us(max(observation_ts)) - epoch_us(min(observation_ts))) // 1000000 AS dwell_seconds,
       count(*) AS signals
FROM numbered GROUP BY device_id, location_id, session
"""
