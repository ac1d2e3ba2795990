"""Reference SQL (DuckDB dialect) for the queries in :mod:`geoaudience.plans.privacy`."""

from __future__ import annotations

from geoaudience.plans.privacy import DEVICE_TABLES

# Erased rows per table and opted-out device.
DEVICE_ERASURE_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, device_id, count(*) AS erased_rows FROM {name}
WHERE device_id IN (SELECT device_id FROM device_segments WHERE segment = 'suppressed')
  {"AND segment IS DISTINCT FROM 'suppressed'" if name == "device_segments" else ""}
GROUP BY device_id
"""
    for name in DEVICE_TABLES
)


def _presence_sql() -> str:
    """Per grid, from fine to coarse: cells with ten devices or more, and the signals of the others."""
    parts = ["left4 AS (SELECT device_id, grid_cell_id AS c FROM device_signals WHERE grid_cell_id BETWEEN 1 AND 6479999999999)"]
    for a in range(4, -1, -1):
        parts.append(f"shown{a} AS (SELECT c, count(DISTINCT device_id) AS n FROM left{a} GROUP BY c HAVING n >= 10)")
        if a:
            w = 360 * 10**a
            coarse = f"(c // {w} // 10) * {w // 10} + c % {w} // 10"
            parts.append(f"left{a - 1} AS (SELECT device_id, {coarse} AS c FROM left{a} WHERE c NOT IN (SELECT c FROM shown{a}))")
    shown = " UNION ALL ".join(f"SELECT {a} AS accuracy, c AS grid_cell_id, n AS devices FROM shown{a}" for a in range(5))
    return f"WITH {', '.join(parts)} {shown}"


# Devices per cell, as fine as ten devices allow.
ANONYMOUS_PRESENCE_MAP_SQL = _presence_sql()
