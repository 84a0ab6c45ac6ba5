"""Reference SQL (DuckDB dialect) for the jobs over map areas."""

from blotter.plans.cells_sql import CLEAN_COMPLAINTS_CTE
from blotter.plans.routes_sql import ROUTE_BOUNDS_SQL

SCAN_AREA_FEATURES_SQL = """
SELECT feature_id, layer,
       json_extract_string(feature, '$.geometry.type') AS geometry_type,
       CASE json_extract_string(feature, '$.geometry.type')
         WHEN 'Polygon' THEN [CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][])]
         WHEN 'MultiPolygon' THEN CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][][])
       END AS polygons,
       CAST(json_extract(feature, '$.properties') AS MAP(VARCHAR, VARCHAR)) AS properties
FROM area_features"""


ROUTE_AREA_COMPLAINTS_SQL = f"""
WITH {CLEAN_COMPLAINTS_CTE},
areas AS ({ROUTE_BOUNDS_SQL}),
held AS (
  SELECT request_id, route_idx, count(*) AS total_count,
         count(*) FILTER (VIC_SEX = 'M') AS male, count(*) FILTER (VIC_SEX = 'F') AS female
  FROM areas JOIN clean ON Latitude BETWEEN south AND north AND Longitude BETWEEN west AND east
  GROUP BY ALL
)
SELECT request_id, route_idx,
       CASE WHEN known THEN coalesce(total_count, 0) END AS total_count,
       CASE WHEN known THEN coalesce(male, 0) END AS male,
       CASE WHEN known THEN coalesce(female, 0) END AS female
FROM (SELECT *, south + west + north + east IS NOT NULL AS known FROM areas)
LEFT JOIN held USING (request_id, route_idx)"""

# Ray casting of every complaint near an area against all of the area's edges.
AREA_COMPLAINT_PROFILE_SQL = f"""
WITH {CLEAN_COMPLAINTS_CTE},
features AS ({SCAN_AREA_FEATURES_SQL}),
p AS (SELECT feature_id, unnest(polygons) AS rings, unnest(range(len(polygons))) AS poly FROM features),
r AS (SELECT feature_id, poly, unnest(rings) AS ring, unnest(range(len(rings))) AS ring_idx FROM p),
e AS (
  SELECT feature_id, poly, ring_idx, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
  FROM (SELECT *, unnest(range(1, len(ring))) AS i FROM r)
),
boxes AS (
  SELECT feature_id, min(least(x1, x2)) AS w, max(greatest(x1, x2)) AS e,
         min(least(y1, y2)) AS s, max(greatest(y1, y2)) AS n
  FROM e GROUP BY feature_id
),
near AS (
  SELECT feature_id, CMPLNT_NUM, Latitude AS lat, Longitude AS lon
  FROM boxes b JOIN clean ON Latitude BETWEEN b.s AND b.n AND Longitude BETWEEN b.w AND b.e
),
odd AS (
  SELECT feature_id, CMPLNT_NUM, poly, ring_idx
  FROM near JOIN e USING (feature_id)
  WHERE (y1 > lat) <> (y2 > lat) AND lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
  GROUP BY ALL HAVING count(*) % 2 = 1
),
inside AS (
  SELECT DISTINCT feature_id, CMPLNT_NUM FROM (
    SELECT feature_id, CMPLNT_NUM FROM odd GROUP BY feature_id, CMPLNT_NUM, poly HAVING max(ring_idx) = 0
  )
),
held AS (
  SELECT feature_id, count(*) AS total_count,
         count(*) FILTER (VIC_SEX = 'M') AS male, count(*) FILTER (VIC_SEX = 'F') AS female
  FROM inside JOIN clean USING (CMPLNT_NUM) GROUP BY feature_id
)
SELECT feature_id, layer,
       CASE layer WHEN 'neighbourhood' THEN properties['ntaname'] WHEN 'borough' THEN properties['boro_name'] END AS name,
       CASE WHEN polygons IS NOT NULL THEN coalesce(total_count, 0) END AS total_count,
       CASE WHEN polygons IS NOT NULL THEN coalesce(male, 0) END AS male,
       CASE WHEN polygons IS NOT NULL THEN coalesce(female, 0) END AS female
FROM features LEFT JOIN held USING (feature_id)"""
