"""Reference SQL (DuckDB dialect) for the route jobs that need no polyline decoding."""

_DISTINCT = "SELECT DISTINCT ON (request_id) * FROM directions"

VALIDATE_REQUESTS_SQL = f"""
SELECT request_id,
       NOT (origin IS NULL OR origin = '' OR destination IS NULL OR destination = '') AS valid,
       CASE WHEN origin IS NULL OR origin = '' OR destination IS NULL OR destination = ''
            THEN 'Missing parameters' END AS error
FROM ({_DISTINCT})"""

_ROUTES = f"""
SELECT request_id, unnest(routes) AS route, CAST(unnest(range(len(routes))) AS INTEGER) AS route_idx
FROM ({_DISTINCT}) WHERE len(routes) > 0"""

ROUTE_BOUNDS_SQL = f"""
SELECT request_id, route_idx,
       route.bounds.southwest.lat AS south, route.bounds.southwest.lng AS west,
       route.bounds.northeast.lat AS north, route.bounds.northeast.lng AS east
FROM ({_ROUTES})"""

ROUTE_STEPS_SQL = f"""
WITH r AS ({_ROUTES}),
l AS (
  SELECT request_id, route_idx, unnest(route.legs) AS leg, CAST(unnest(range(len(route.legs))) AS INTEGER) AS leg_idx
  FROM r WHERE len(route.legs) > 0
),
s AS (
  SELECT request_id, route_idx, leg_idx, unnest(leg.steps) AS step,
         CAST(unnest(range(len(leg.steps))) AS INTEGER) AS step_idx
  FROM l WHERE len(leg.steps) > 0
)
SELECT request_id, route_idx, leg_idx, step_idx, step.polyline.points AS points FROM s"""
