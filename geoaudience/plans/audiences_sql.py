"""Reference SQL (DuckDB dialect) for the audience queries in :mod:`geoaudience.plans.audiences`."""

from __future__ import annotations

from geoaudience.plans.delivery_sql import DEVICE_DWELL_SQL, FIRST_VISITS_SQL

_OCTET = "([01]?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])"

# Devices without a visit that share a valid IPv4 address with a visiting device.
IP_MATCHED_AUDIENCE_SQL = f"""
WITH uses AS (
    SELECT DISTINCT device_id, ip_address
    FROM (SELECT device_id, ip_address FROM device_signals UNION ALL SELECT device_id, ip_address FROM device_pings)
    WHERE regexp_full_match(ip_address, '{_OCTET}(\\.{_OCTET}){{3}}')
      AND device_id <> '00000000-0000-0000-0000-000000000000'
),
visitors AS (SELECT DISTINCT device_id FROM ({FIRST_VISITS_SQL}))
SELECT device_id, count(*) AS shared_addresses FROM uses
WHERE device_id NOT IN (SELECT device_id FROM visitors)
  AND ip_address IN (SELECT ip_address FROM uses WHERE device_id IN (SELECT device_id FROM visitors))
GROUP BY device_id
"""

_APRIL_VISITS_SQL = FIRST_VISITS_SQL.replace("2024-03-01", "2024-04-01").replace("2024-03-31", "2024-04-30")


def _audience_sql(visits: str, start: str, end: str) -> str:
    return f"""
    SELECT device_id, 'visit_based' AS source FROM ({visits})
    UNION SELECT device_id, segment FROM device_segments
    WHERE segment IN ('ip_matched', 'lookalike') AND week_start BETWEEN DATE '{start}' AND DATE '{end}'
    """


# Devices in only one of the audiences of March and April.
AUDIENCE_DELTA_SQL = f"""
WITH march AS ({_audience_sql(FIRST_VISITS_SQL, '2024-03-01', '2024-03-31')}),
april AS ({_audience_sql(_APRIL_VISITS_SQL, '2024-04-01', '2024-04-30')})
SELECT source, device_id, 'left' AS change
FROM (SELECT source, device_id FROM march EXCEPT SELECT source, device_id FROM april) WHERE device_id IS NOT NULL
UNION ALL
SELECT source, device_id, 'entered' AS change
FROM (SELECT source, device_id FROM april EXCEPT SELECT source, device_id FROM march) WHERE device_id IS NOT NULL
"""

# Visitors per location, week of the first visit and weeks since then.
VISITOR_RETENTION_SQL = f"""
WITH weeks AS (
    SELECT DISTINCT location_id, device_id, CAST(date_trunc('week', visit_date) AS DATE) AS week
    FROM ({DEVICE_DWELL_SQL})
),
cohorts AS (SELECT *, min(week) OVER (PARTITION BY location_id, device_id) AS cohort_week FROM weeks)
SELECT location_id, cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS devices
FROM cohorts GROUP BY ALL
"""

# Visit rates of exposed and unexposed devices per campaign and region.
CAMPAIGN_VISIT_LIFT_SQL = """
WITH population AS (
    SELECT DISTINCT device_id, region FROM device_segments
    WHERE device_id IS NOT NULL AND region IS NOT NULL AND device_id NOT IN (
        SELECT device_id FROM device_segments WHERE segment = 'suppressed' AND device_id IS NOT NULL)
),
flags AS (
    SELECT c.campaign_id, p.region, p.device_id,
           EXISTS (SELECT 1 FROM impressions i
                   WHERE i.campaign_id = c.campaign_id AND i.device_id = p.device_id) AS exposed,
           EXISTS (SELECT 1 FROM store_visits v
                   WHERE v.campaign_id = c.campaign_id AND v.device_id = p.device_id) AS visited
    FROM (SELECT DISTINCT campaign_id FROM impressions WHERE campaign_id IS NOT NULL) c CROSS JOIN population p
),
counts AS (
    SELECT campaign_id, region,
           count(*) FILTER (exposed) AS exposed_devices, count(*) FILTER (exposed AND visited) AS exposed_visitors,
           count(*) FILTER (NOT exposed) AS unexposed_devices,
           count(*) FILTER (NOT exposed AND visited) AS unexposed_visitors
    FROM flags GROUP BY campaign_id, region
)
SELECT campaign_id, region, exposed_devices, exposed_visitors, exposed_visitors / exposed_devices AS exposed_rate,
       unexposed_devices, unexposed_visitors, unexposed_visitors / nullif(unexposed_devices, 0) AS unexposed_rate,
       (exposed_visitors / exposed_devices) / nullif(unexposed_visitors / nullif(unexposed_devices, 0), 0) AS lift
FROM counts WHERE exposed_devices > 0
"""
