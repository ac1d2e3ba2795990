"""Reference SQL (DuckDB dialect) for the graph jobs in :mod:`geoaudience.plans.graphs`.

Components are computed by recursive reachability, which is exact but grows
with the square of a component's size; it suits small test tables only.
"""

from __future__ import annotations

from geoaudience.plans.signals_sql import ipv4_number_sql

# Devices grouped by shared valid IPv4 addresses.
IP_DEVICE_COMPONENTS_SQL = f"""
WITH RECURSIVE
nodes AS (SELECT DISTINCT device_id FROM device_signals
          WHERE device_id IS NOT NULL AND device_id <> '00000000-0000-0000-0000-000000000000'),
pairs AS (SELECT DISTINCT device_id, ip_address FROM device_signals
          WHERE device_id IN (SELECT device_id FROM nodes) AND {ipv4_number_sql('ip_address')} IS NOT NULL),
edges AS (SELECT a.device_id AS src, b.device_id AS dst FROM pairs a JOIN pairs b USING (ip_address)),
reach(node, label) AS (
    SELECT device_id, device_id FROM nodes
    UNION
    SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.node
),
labels AS (SELECT node, min(label) AS component_id FROM reach GROUP BY node)
SELECT node AS device_id, component_id, count(*) OVER (PARTITION BY component_id) AS size FROM labels
"""

# Household ids merged through shared postal codes and record-parcel links.
HOUSEHOLD_COMPONENTS_SQL = """
WITH RECURSIVE
nodes AS (SELECT household_id AS h FROM postal_households WHERE household_id IS NOT NULL
          UNION SELECT household_id FROM parcels WHERE household_id IS NOT NULL
          UNION SELECT household_id FROM household_records WHERE household_id IS NOT NULL),
coded AS (SELECT DISTINCT postal_code_ext, household_id FROM postal_households
          WHERE household_id IS NOT NULL AND postal_code_ext IS NOT NULL AND postal_code_ext <> ''),
linked AS (SELECT r.household_id AS a, p.household_id AS b FROM household_records r
           JOIN parcels p ON p.parcel_id = r.parcel_id
           WHERE r.household_id IS NOT NULL AND p.household_id IS NOT NULL),
edges AS (SELECT x.household_id AS src, y.household_id AS dst FROM coded x JOIN coded y USING (postal_code_ext)
          UNION SELECT a, b FROM linked UNION SELECT b, a FROM linked),
reach(node, label) AS (
    SELECT h, h FROM nodes
    UNION
    SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.node
),
labels AS (SELECT node, min(label) AS root_id FROM reach GROUP BY node)
SELECT node AS household_id, root_id, count(*) OVER (PARTITION BY root_id) AS size FROM labels
"""
