"""Reference SQL (DuckDB dialect) for the campaign queries in :mod:`geoaudience.plans.campaigns`."""

from __future__ import annotations

from geoaudience.plans.parcels_sql import DEVICE_HOUSEHOLDS_SQL


def _active(as_of: str) -> str:
    return f"SELECT * FROM campaigns WHERE status = 'active' AND start_date <= DATE '{as_of}'"


def daily_impressions_sql(as_of: str = "2024-04-15") -> str:
    return f"""
SELECT campaign_id, impression_date, count(*) AS impressions, count(DISTINCT device_id) AS unique_devices,
       count(*) FILTER (WHERE channel = 'mobile') AS mobile_count,
       count(*) FILTER (WHERE channel = 'desktop') AS desktop_count
FROM impressions i
WHERE EXISTS (SELECT 1 FROM ({_active(as_of)}) a WHERE a.campaign_id = i.campaign_id)
GROUP BY campaign_id, impression_date
"""


# Impression counts per active campaign and day.
DAILY_IMPRESSIONS_SQL = daily_impressions_sql()

# Distinct unsuppressed visiting devices per campaign.
VISIT_ATTRIBUTION_SQL = """
SELECT campaign_id, count(DISTINCT device_id) AS attributed_visits
FROM store_visits v
WHERE NOT EXISTS (SELECT 1 FROM device_segments s
                  WHERE s.segment = 'suppressed' AND s.device_id = v.device_id)
GROUP BY campaign_id
"""


def campaign_performance_sql(as_of: str = "2024-04-15") -> str:
    return f"""
SELECT a.campaign_id, a.campaign_name,
       CAST(sum(d.impressions) AS BIGINT) AS total_impressions,
       CAST(sum(d.unique_devices) AS BIGINT) AS total_reach,
       CAST(sum(d.mobile_count) AS BIGINT) AS mobile_impressions,
       CAST(sum(d.desktop_count) AS BIGINT) AS desktop_impressions,
       v.attributed_visits, DATE '{as_of}' AS report_date
FROM ({_active(as_of)}) a
LEFT JOIN ({daily_impressions_sql(as_of)}) d ON d.campaign_id = a.campaign_id
LEFT JOIN ({VISIT_ATTRIBUTION_SQL}) v ON v.campaign_id = a.campaign_id
GROUP BY a.campaign_id, a.campaign_name, v.attributed_visits
"""


# The campaign performance report for one report date.
CAMPAIGN_PERFORMANCE_REPORT_SQL = campaign_performance_sql()

# The partitioned report after runs for 2024-04-15, 2024-04-30 and 2024-04-15 again.
CAMPAIGN_REPORT_IDEMPOTENT_SQL = (
    campaign_performance_sql("2024-04-15") + " UNION ALL " + campaign_performance_sql("2024-04-30")
)

# Devices whose visit followed an impression of the same campaign.
EXPOSED_VISIT_ATTRIBUTION_SQL = """
SELECT v.campaign_id, count(DISTINCT v.device_id) AS exposed_visitors
FROM store_visits v
WHERE v.campaign_id IS NOT NULL AND v.device_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM device_segments s WHERE s.segment = 'suppressed' AND s.device_id = v.device_id)
  AND EXISTS (SELECT 1 FROM impressions i WHERE i.campaign_id = v.campaign_id AND i.device_id = v.device_id
              AND i.impression_date <= CAST(v.visit_ts AS DATE))
GROUP BY v.campaign_id
"""

# Devices per campaign and impression frequency.
CAMPAIGN_FREQUENCY_SQL = """
SELECT campaign_id, k, count(*) AS devices FROM (
    SELECT campaign_id, device_id, count(*) AS k FROM impressions
    WHERE campaign_id IS NOT NULL AND device_id IS NOT NULL GROUP BY 1, 2)
GROUP BY 1, 2
"""

# Devices shared by each pair of segments per week.
SEGMENT_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT week_start, device_id, segment FROM device_segments
           WHERE device_id IS NOT NULL AND segment IS NOT NULL AND week_start IS NOT NULL)
SELECT a.week_start, a.segment AS segment_1, b.segment AS segment_2, count(*) AS shared_devices
FROM m a JOIN m b ON a.week_start = b.week_start AND a.device_id = b.device_id
WHERE a.segment COLLATE "binary" < b.segment COLLATE "binary"
GROUP BY 1, 2, 3
"""

# The weekly validation summary for the week of 2024-03-11.
WEEKLY_VALIDATION_SQL = """
SELECT count(*) AS total_records,
       count(DISTINCT CASE WHEN segment = 'segment_a' THEN device_id END) AS seg_a,
       count(DISTINCT CASE WHEN segment = 'segment_b' THEN device_id END) AS seg_b,
       count(DISTINCT CASE WHEN segment = 'segment_c' THEN device_id END) AS seg_c,
       'Records: ' || count(*) || '; seg_a: ' || count(DISTINCT CASE WHEN segment = 'segment_a' THEN device_id END)
       || '; seg_b: ' || count(DISTINCT CASE WHEN segment = 'segment_b' THEN device_id END)
       || '; seg_c: ' || count(DISTINCT CASE WHEN segment = 'segment_c' THEN device_id END) AS message
FROM device_segments WHERE week_start = DATE '2024-03-11'
"""

# New devices, reach so far and share of the final reach per campaign and day.
CAMPAIGN_REACH_CURVE_SQL = """
WITH seen AS (SELECT DISTINCT campaign_id, impression_date, device_id FROM impressions
              WHERE campaign_id IS NOT NULL AND impression_date IS NOT NULL AND device_id IS NOT NULL),
days AS (
    SELECT d.campaign_id, d.impression_date,
           (SELECT count(DISTINCT device_id) FROM seen s
            WHERE s.campaign_id = d.campaign_id AND s.impression_date <= d.impression_date) AS reach
    FROM (SELECT DISTINCT campaign_id, impression_date FROM seen) d
)
SELECT campaign_id, impression_date,
       reach - coalesce(lag(reach) OVER (PARTITION BY campaign_id ORDER BY impression_date), 0) AS new_devices,
       reach, reach / max(reach) OVER (PARTITION BY campaign_id) AS reach_share
FROM days
"""

# Reach and visits per campaign, by household.
CAMPAIGN_HOUSEHOLD_REPORT_SQL = f"""
WITH homes AS (
    SELECT device_id, household_id FROM ({DEVICE_HOUSEHOLDS_SQL})
    WHERE device_id <> '00000000-0000-0000-0000-000000000000'
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY signals DESC, household_id) = 1
),
seen AS (SELECT i.campaign_id, h.household_id, h.device_id FROM impressions i JOIN homes h USING (device_id)
         WHERE i.campaign_id IS NOT NULL),
reached AS (SELECT campaign_id, household_id, count(DISTINCT device_id) AS devices, count(*) AS impressions
            FROM seen GROUP BY 1, 2),
visitors AS (
    SELECT DISTINCT v.campaign_id, h.household_id, v.device_id,
           (v.campaign_id, v.device_id) IN (SELECT (campaign_id, device_id) FROM seen) AS saw
    FROM store_visits v JOIN homes h USING (device_id)
    WHERE v.campaign_id IS NOT NULL
      AND v.device_id NOT IN (SELECT device_id FROM device_segments WHERE segment = 'suppressed' AND device_id IS NOT NULL)
),
visiting AS (SELECT campaign_id, household_id, bool_or(saw) AS saw FROM visitors GROUP BY 1, 2)
SELECT campaign_id, count(*) AS households, CAST(sum(devices) AS BIGINT) AS devices,
       CAST(sum(impressions) AS BIGINT) AS impressions, count(saw) AS visiting_households,
       count(*) FILTER (WHERE NOT saw) AS cross_device_households
FROM reached LEFT JOIN visiting USING (campaign_id, household_id) GROUP BY campaign_id
"""
