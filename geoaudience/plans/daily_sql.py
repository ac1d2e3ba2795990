"""Reference SQL (DuckDB dialect) for the daily jobs in :mod:`geoaudience.plans.daily`."""

from __future__ import annotations

from geoaudience.plans.signals_sql import DAILY_CELL_STATS_SQL, LATE_SIGNAL_RESTATEMENT_SQL

# Cell statistics of the arrival day 2024-03-15.
DAILY_PARTITION_RUN_SQL = """
SELECT grid_cell_id, count(DISTINCT device_id) AS unique_devices, count(*) AS total_signals,
       min(observation_ts) AS first_seen, max(observation_ts) AS last_seen
FROM device_signals WHERE observation_date = DATE '2024-03-15' GROUP BY grid_cell_id
"""

# The backfilled output equals the cell statistics of every arrival day.
DAILY_BACKFILL_SQL = DAILY_CELL_STATS_SQL

# The merged event-day statistics equal the restated statistics.
EVENT_DAY_STATS_MERGE_SQL = LATE_SIGNAL_RESTATEMENT_SQL
