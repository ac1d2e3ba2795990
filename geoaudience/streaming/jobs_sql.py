"""Reference SQL (DuckDB dialect) for the streaming jobs: their final state equals a batch query."""

from __future__ import annotations

from geoaudience.plans.delivery_sql import FIRST_VISITS_SQL
from geoaudience.plans.signals_sql import DAILY_CELL_STATS_SQL, SIGNAL_CLEAN_SQL

# Final streamed cell statistics equal the batch statistics.
STREAMING_CELL_STATS_SQL = DAILY_CELL_STATS_SQL

# Final streamed first visits equal the batch first visits.
STREAMING_FIRST_VISITS_SQL = FIRST_VISITS_SQL

# Final streamed impression counts: all campaigns, NULLs as groups.
STREAMING_IMPRESSION_COUNTS_SQL = """
SELECT campaign_id, impression_date, count(*) AS impressions, count(DISTINCT device_id) AS unique_devices,
       count(*) FILTER (WHERE channel = 'mobile') AS mobile_count,
       count(*) FILTER (WHERE channel = 'desktop') AS desktop_count
FROM impressions GROUP BY campaign_id, impression_date
"""

# The clean sink holds the distinct usable rows.
STREAMING_SIGNAL_QUARANTINE_SQL = SIGNAL_CLEAN_SQL
