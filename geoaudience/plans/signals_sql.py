"""Reference SQL (DuckDB dialect) for the signal-table queries in :mod:`geoaudience.plans.signals`."""

from __future__ import annotations

_IPV4_RE = r"([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})"


def ipv4_number_sql(ip: str) -> str:
    """IPv4 number of ``ip``, NULL when it is not four decimal octets 0-255."""
    octet = [f"CAST(regexp_extract({ip}, '{_IPV4_RE}', {i}) AS BIGINT)" for i in range(1, 5)]
    in_range = " AND ".join(f"{o} <= 255" for o in octet)
    return (
        f"(CASE WHEN regexp_full_match({ip}, '{_IPV4_RE}') THEN "
        f"CASE WHEN {in_range} THEN {octet[0]} * 16777216 + {octet[1]} * 65536 + {octet[2]} * 256 + {octet[3]} END END)"
    )


# Dirt per arrival day.
SIGNAL_QUALITY_REPORT_SQL = f"""
SELECT observation_date,
       count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM device_signals d
                   WHERE d.observation_date = s.observation_date)) AS repeated_rows,
       count(*) FILTER (WHERE grid_cell_id IS NULL) AS null_cell_rows,
       count(*) FILTER (WHERE observation_ts IS NULL) AS null_ts_rows,
       count(*) FILTER (WHERE observation_ts IS NOT NULL
                        AND CAST(observation_ts AS DATE) < observation_date) AS late_rows,
       count(*) FILTER (WHERE ip_address IS NOT NULL AND {ipv4_number_sql('ip_address')} IS NULL) AS bad_ip_rows
FROM device_signals s
GROUP BY observation_date
"""

# Usable rows, one per distinct row.
SIGNAL_CLEAN_SQL = """
SELECT DISTINCT * FROM device_signals WHERE observation_ts IS NOT NULL AND grid_cell_id IS NOT NULL
"""

_CELL_STATS = """count(DISTINCT device_id) AS unique_devices, count(*) AS total_signals,
       min(observation_ts) AS first_seen, max(observation_ts) AS last_seen"""

# Cell statistics per arrival day.
DAILY_CELL_STATS_SQL = f"""
SELECT observation_date, grid_cell_id, {_CELL_STATS}
FROM device_signals GROUP BY observation_date, grid_cell_id
"""

# Cell statistics per event day.
LATE_SIGNAL_RESTATEMENT_SQL = f"""
SELECT CAST(observation_ts AS DATE) AS event_date, grid_cell_id, {_CELL_STATS}
FROM device_signals WHERE observation_ts IS NOT NULL GROUP BY 1, 2
"""

# Ten busiest cells per arrival day.
TOP_CELLS_PER_DAY_SQL = """
SELECT observation_date, CAST(cell_rank AS INTEGER) AS cell_rank, grid_cell_id, unique_devices FROM (
    SELECT *, row_number() OVER (PARTITION BY observation_date
                                 ORDER BY unique_devices DESC, grid_cell_id) AS cell_rank
    FROM (SELECT observation_date, grid_cell_id, count(DISTINCT device_id) AS unique_devices
          FROM device_signals WHERE grid_cell_id IS NOT NULL GROUP BY 1, 2)
) WHERE cell_rank <= 10
"""

# Activity per device.
DEVICE_ACTIVITY_PROFILE_SQL = """
SELECT device_id, count(*) AS signals, count(DISTINCT observation_date) AS active_days,
       count(DISTINCT grid_cell_id) AS distinct_cells,
       min(observation_ts) AS first_seen, max(observation_ts) AS last_seen
FROM device_signals GROUP BY device_id
"""

# Most frequent cell per device.
HOME_CELL_SQL = """
SELECT device_id, arg_min(grid_cell_id, (-n, grid_cell_id)) AS home_cell_id, max(n) AS home_signals,
       CAST(sum(n) AS BIGINT) AS total_signals
FROM (SELECT device_id, grid_cell_id, count(*) AS n FROM device_signals
      WHERE grid_cell_id IS NOT NULL GROUP BY 1, 2)
GROUP BY device_id
"""

# Centre of each observed cell.
CELL_CENTERS_SQL = """
SELECT grid_cell_id,
       CASE WHEN grid_cell_id >= 0 AND grid_cell_id < 6480000000000
            THEN (floor(grid_cell_id / 3600000) - 900000 + 0.5) / 1e4 END AS center_lat,
       CASE WHEN grid_cell_id >= 0 AND grid_cell_id < 6480000000000
            THEN (grid_cell_id % 3600000 - 1800000 + 0.5) / 1e4 END AS center_lon
FROM (SELECT DISTINCT grid_cell_id FROM device_signals WHERE grid_cell_id IS NOT NULL)
"""

# IPv4 number of each observed address text.
SIGNAL_IP_NUMBERS_SQL = f"""
SELECT ip_address, {ipv4_number_sql('ip_address')} AS ip_number
FROM (SELECT DISTINCT ip_address FROM device_signals WHERE ip_address IS NOT NULL)
"""
