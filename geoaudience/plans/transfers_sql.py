"""Reference SQL (DuckDB dialect) for the transfer and export jobs in :mod:`geoaudience.plans.transfers`."""

from __future__ import annotations

# Loaded rows of the daily transfer: groups that fit the typed table, empty text as NULL.
DAILY_OBSERVATION_COUNTS_SQL = """
SELECT nullif(device_id, '') AS device_id, CAST(campaign_id AS INTEGER) AS campaign_id,
       observation_date AS event_date, nullif(source_type, '') AS metadata,
       CAST(cnt AS INTEGER) AS record_count
FROM (SELECT device_id, campaign_id, observation_date, source_type, count(*) AS cnt
      FROM device_signals WHERE observation_date = DATE '2024-03-15' GROUP BY ALL)
WHERE (device_id IS NULL OR length(device_id) <= 100)
  AND (source_type IS NULL OR length(source_type) <= 50)
  AND (campaign_id IS NULL OR campaign_id BETWEEN -2147483648 AND 2147483647)
  AND cnt <= 2147483647
"""

# The audience CSV read back: the text 'NULL' reads as NULL.
EXPORT_AUDIENCE_CSV_SQL = """
SELECT nullif(device_id, 'NULL') AS device_id, nullif(segment, 'NULL') AS segment,
       nullif(region, 'NULL') AS region, score, week_start AS export_date
FROM device_segments
"""

# The signal TSV chunks read back: '' reads as NULL.
EXPORT_TSV_CHUNKED_SQL = """
SELECT nullif(device_id, '') AS device_id, observation_ts, observation_date, grid_cell_id,
       nullif(source_type, '') AS source_type, nullif(ip_address, '') AS ip_address, campaign_id
FROM device_signals
"""

# The impression TSV read back: '' reads as NULL.
EXPORT_TSV_PLAIN_SQL = """
SELECT campaign_id, impression_date, nullif(device_id, '') AS device_id, nullif(channel, '') AS channel
FROM impressions
"""

# The signal table written partitioned by arrival date and read back.
WRITE_PARTITIONED_SQL = "SELECT * FROM device_signals"

# Three dates replaced by their distinct rows, every other date untouched.
OVERWRITE_PARTITION_SQL = """
SELECT DISTINCT * FROM device_signals
WHERE observation_date BETWEEN DATE '2024-03-10' AND DATE '2024-03-12'
UNION ALL
SELECT * FROM device_signals
WHERE observation_date NOT BETWEEN DATE '2024-03-10' AND DATE '2024-03-12'
"""
