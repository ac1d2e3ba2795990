"""Reference SQL (DuckDB dialect) for the list-upkeep queries in :mod:`geoaudience.plans.lists`."""

from __future__ import annotations

from geoaudience.plans.delivery_sql import cells_within_sql, haversine_sql

# Lists with the feed status copied where present and different.
LIST_STATUS_SYNC_SQL = """
SELECT l.list_id, l.list_name,
       CASE WHEN f.st IS NOT NULL AND coalesce(l.status, '') <> f.st THEN f.st ELSE l.status END AS status,
       l.load_date, l.last_update
FROM location_lists l
LEFT JOIN (SELECT list_id, min(status) AS st FROM list_feed
           WHERE list_id IS NOT NULL AND status IS NOT NULL GROUP BY list_id) f ON f.list_id = l.list_id
"""


def stale_lists_sql(skip_nulls: bool) -> str:
    later = (
        "CASE WHEN s.last_update IS NULL THEN p.last_update WHEN p.last_update IS NULL THEN s.last_update "
        "ELSE greatest(s.last_update, p.last_update) END"
        if skip_nulls
        else "CASE WHEN s.last_update IS NOT NULL AND p.last_update IS NOT NULL "
        "THEN greatest(s.last_update, p.last_update) END"
    )
    return f"""
SELECT s.list_id, s.list_name, s.status, s.load_date, s.last_update,
       p.list_id AS snap_list_id, p.status AS snap_status, p.load_date AS snap_load_date,
       p.last_update AS snap_last_update, p.feed_ts AS snap_feed_ts
FROM location_lists s LEFT JOIN list_feed p ON s.list_id = p.list_id
WHERE s.status = 'OK'
  AND coalesce(s.load_date, p.load_date, DATE '2000-01-01')
      < coalesce({later}, s.load_date, p.load_date, DATE '2000-01-02')
"""


# OK lists updated since their last load; a missing update date makes the later date unknown.
STALE_LISTS_SQL = stale_lists_sql(False)
# The same check where the later date ignores a missing one.
STALE_LISTS_SKIP_NULLS_SQL = stale_lists_sql(True)

# Lists with at least one point missing from the grid map.
UNMAPPED_LISTS_SQL = """
SELECT * FROM location_lists
WHERE list_id IN (SELECT DISTINCT list_id FROM target_locations p
                  WHERE NOT EXISTS (SELECT 1 FROM grid_cell_map g WHERE g.point_id = p.location_id))
"""

# Every cell within 91.44 m of every point, with the distance to the cell centre.
GRID_MAP_REBUILD_SQL = f"""
SELECT grid_cell_id, location_id AS point_id, list_id, center_m AS distance_m
FROM ({cells_within_sql("SELECT location_id, list_id, lat, lon FROM target_locations")})
"""

# The live map with the rows of stale lists and of lists with unmapped points rebuilt.
LIVE_MAP_REFRESH_SQL = f"""
WITH due AS (SELECT list_id FROM ({STALE_LISTS_SQL}) UNION SELECT list_id FROM ({UNMAPPED_LISTS_SQL}))
SELECT * FROM grid_cell_map WHERE list_id IS NULL OR list_id NOT IN (SELECT list_id FROM due)
UNION ALL
SELECT * FROM ({GRID_MAP_REBUILD_SQL}) WHERE list_id IN (SELECT list_id FROM due)
"""

_CENTER_LAT = "((floor(g.grid_cell_id / 3600000) - 900000 + 0.5) / 1e4)"
_CENTER_LON = "((g.grid_cell_id % 3600000 - 1800000 + 0.5) / 1e4)"

# Every live grid-map row checked against its point.
CELL_MAP_DISTANCE_AUDIT_SQL = f"""
SELECT grid_cell_id, point_id, list_id, distance_m, recomputed_m,
       CASE WHEN NOT found THEN 'orphan'
            WHEN lat IS NULL OR lon IS NULL THEN 'no_coordinates'
            WHEN abs(distance_m - recomputed_m) <= 0.01 THEN 'ok'
            ELSE 'mismatch' END AS verdict
FROM (
    SELECT g.grid_cell_id, g.point_id, g.list_id, g.distance_m, t.lat, t.lon,
           t.location_id IS NOT NULL AS found,
           CASE WHEN t.lat IS NOT NULL AND t.lon IS NOT NULL
                THEN {haversine_sql('t.lat', 't.lon', _CENTER_LAT, _CENTER_LON)} END AS recomputed_m
    FROM grid_cell_map g LEFT JOIN target_locations t ON t.location_id = g.point_id
)
"""

# The lists table after adding the process-step column.
ADD_COLUMN_IF_MISSING_SQL = """
SELECT list_id, list_name, status, load_date, last_update, CAST(NULL AS VARCHAR) AS process_step
FROM location_lists
"""

# The synced lists with the process-step column.
LOCATION_LIST_MAINTENANCE_SQL = f"""
SELECT *, CAST(NULL AS VARCHAR) AS process_step FROM ({LIST_STATUS_SYNC_SQL})
"""
