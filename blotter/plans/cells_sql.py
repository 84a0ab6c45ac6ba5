"""Reference SQL (DuckDB dialect) for the complaint-table jobs.

Each constant states in plain relational form what the job of the same name
returns, over a view ``complaints`` of the raw table. The tests run these
next to the Spark jobs and compare the results; the Spark plans differ on
purpose (grid arithmetic instead of a range join, semi joins instead of
``IN`` subqueries, map-side combining).
"""

# Strict MM/dd/yyyy: the shape check guards the lenient strptime.
_VALID_FR_DT = (
    "regexp_full_match(CMPLNT_FR_DT, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
    "AND try_strptime(CMPLNT_FR_DT, '%m/%d/%Y') IS NOT NULL"
)

_CLEAN_COLS = (
    "CMPLNT_NUM, CMPLNT_FR_DT, CMPLNT_FR_TM, ADDR_PCT_CD, RPT_DT, KY_CD, OFNS_DESC, PD_CD, PD_DESC, "
    "CRM_ATPT_CPTD_CD, BORO_NM, SUSP_AGE_GROUP, SUSP_RACE, SUSP_SEX, Latitude, Longitude, "
    "VIC_AGE_GROUP, VIC_RACE, VIC_SEX"
)

# Steps 1 and 2 of cleaning: singleton ids with a valid start date, inside the city box.
_CLEAN_START = f"""
singles AS (
  SELECT CMPLNT_NUM FROM complaints WHERE CMPLNT_NUM IS NOT NULL
  GROUP BY CMPLNT_NUM HAVING count(*) = 1
),
s1 AS (
  SELECT {_CLEAN_COLS} FROM complaints
  WHERE CMPLNT_NUM IN (SELECT CMPLNT_NUM FROM singles) AND {_VALID_FR_DT}
),
s2 AS (
  SELECT * FROM s1 WHERE Longitude BETWEEN -76 AND -70 AND Latitude BETWEEN 40 AND 42
)"""

CLEAN_COMPLAINTS_CTE = f"""{_CLEAN_START},
codes AS (
  SELECT KY_CD, max(CASE WHEN OFNS_DESC <> '(null)' THEN OFNS_DESC END) AS canonical
  FROM s2 WHERE OFNS_DESC IS NOT NULL
  GROUP BY KY_CD HAVING count(DISTINCT OFNS_DESC) = 2
),
s3 AS (
  SELECT s2.* REPLACE (CASE WHEN s2.OFNS_DESC = '(null)' THEN codes.canonical ELSE s2.OFNS_DESC END AS OFNS_DESC)
  FROM s2 JOIN codes ON s2.KY_CD = codes.KY_CD
),
s4 AS (
  SELECT * FROM s3 WHERE SUSP_AGE_GROUP IN ('<18', '18-24', '25-44', '45-64', '65+', 'UNKNOWN', '(null)')
),
clean AS (
  SELECT * REPLACE (
    CASE WHEN SUSP_AGE_GROUP = '(null)' THEN 'UNKNOWN' ELSE SUSP_AGE_GROUP END AS SUSP_AGE_GROUP,
    CASE WHEN SUSP_RACE = '(null)' THEN 'UNKNOWN' ELSE SUSP_RACE END AS SUSP_RACE)
  FROM s4
)"""

CLEAN_COMPLAINTS_SQL = f"WITH {CLEAN_COMPLAINTS_CTE}\nSELECT * FROM clean"

CLEAN_COMPLAINTS_CORRECTED_SQL = f"""WITH {_CLEAN_START},
codes AS (
  SELECT KY_CD, max(CASE WHEN OFNS_DESC <> '(null)' THEN OFNS_DESC END) AS canonical
  FROM s2 GROUP BY KY_CD
),
s3 AS (
  SELECT s2.* REPLACE (
    CASE s2.KY_CD
      WHEN 116 THEN 'SEX CRIMES'
      WHEN 124 THEN 'KIDNAPPING & RELATED OFFENSES'
      WHEN 125 THEN 'NYS LAWS-UNCLASSIFIED FELONY'
      WHEN 343 THEN 'THEFT OF SERVICES'
      WHEN 364 THEN 'OTHER STATE LAWS (NON PENAL LAW)'
      ELSE CASE WHEN s2.OFNS_DESC = '(null)' THEN codes.canonical ELSE s2.OFNS_DESC END
    END AS OFNS_DESC,
    coalesce(s2.SUSP_RACE, 'UNKNOWN') AS SUSP_RACE,
    coalesce(s2.SUSP_AGE_GROUP, 'UNKNOWN') AS SUSP_AGE_GROUP)
  FROM s2 LEFT JOIN codes ON s2.KY_CD IS NOT DISTINCT FROM codes.KY_CD
),
s4 AS (
  SELECT * FROM s3 WHERE SUSP_AGE_GROUP IN ('<18', '18-24', '25-44', '45-64', '65+', 'UNKNOWN', '(null)')
)
SELECT * REPLACE (
  CASE WHEN SUSP_AGE_GROUP = '(null)' THEN 'UNKNOWN' ELSE SUSP_AGE_GROUP END AS SUSP_AGE_GROUP,
  CASE WHEN SUSP_RACE = '(null)' THEN 'UNKNOWN' ELSE SUSP_RACE END AS SUSP_RACE)
FROM s4"""

CLEAN_LIGHT_SQL = "SELECT *, coalesce(SUSP_RACE, 'UNKNOWN') AS SUSP_RACE_UPDATED FROM complaints"

# The preset grid as a table, edges as origin + i * step in double precision.
_GRID_CTE = """grid AS (
  SELECT r * 320 + c AS cell_id,
         40.49e0 + r * 0.0013970348184950516e0 AS min_lat,
         -74.27e0 + c * 0.0018428656081240786e0 AS min_lon,
         40.49e0 + (r + 1) * 0.0013970348184950516e0 AS max_lat,
         -74.27e0 + (c + 1) * 0.0018428656081240786e0 AS max_lon
  FROM range(307) AS rr(r), range(320) AS cc(c)
)"""

# Closed range join of clean complaints with the grid.
INDEXED_CTE = f"""{CLEAN_COMPLAINTS_CTE},
{_GRID_CTE},
indexed AS (
  SELECT clean.*, grid.cell_id
  FROM clean JOIN grid
    ON clean.Latitude BETWEEN grid.min_lat AND grid.max_lat
   AND clean.Longitude BETWEEN grid.min_lon AND grid.max_lon
)"""

INDEX_COMPLAINTS_TO_CELLS_SQL = f"WITH {INDEXED_CTE}\nSELECT * FROM indexed"

INDEX_COMPLAINTS_HALF_OPEN_SQL = f"""WITH {CLEAN_COMPLAINTS_CTE},
{_GRID_CTE}
SELECT clean.*, grid.cell_id
FROM clean JOIN grid
  ON clean.Latitude >= grid.min_lat AND clean.Latitude < grid.max_lat
 AND clean.Longitude >= grid.min_lon AND clean.Longitude < grid.max_lon"""

_SEX_COUNTS_CTE = f"""{INDEXED_CTE},
counts AS (
  SELECT cell_id,
         count(*) AS total_count,
         count(*) FILTER (WHERE VIC_SEX = 'M') AS male,
         count(*) FILTER (WHERE VIC_SEX = 'F') AS female
  FROM indexed GROUP BY cell_id
)"""

CELL_SEX_MAP_SQL = f"""WITH {_SEX_COUNTS_CTE}
SELECT counts.cell_id, total_count, male, female,
       CAST(CASE WHEN female >= 1.5 * male THEN 0
                 WHEN female >= 1.25 * male THEN 1
                 WHEN male >= 1.5 * female THEN 4
                 ELSE 2 END AS INTEGER) AS class_code,
       min_lat, min_lon, max_lat, max_lon
FROM counts JOIN grid USING (cell_id)"""

CELL_SEX_MAP_CORRECTED_SQL = f"""WITH {_SEX_COUNTS_CTE}
SELECT counts.cell_id, total_count, male, female,
       CAST(CASE WHEN male = 0 AND female = 0 THEN 5
                 WHEN female >= 1.5 * male THEN 0
                 WHEN female >= 1.25 * male THEN 1
                 WHEN male >= 1.5 * female THEN 4
                 WHEN male >= 1.25 * female THEN 3
                 ELSE 2 END AS INTEGER) AS class_code,
       min_lat, min_lon, max_lat, max_lon
FROM counts JOIN grid USING (cell_id)"""

_AGE_PROFILE_CTE = f"""{INDEXED_CTE},
age_profile AS (
  SELECT cell_id, VIC_AGE_GROUP, count(*) AS n,
         CAST(CASE WHEN count(*) > 1 THEN
           CASE VIC_AGE_GROUP WHEN '<18' THEN 1 WHEN '18-24' THEN 2 WHEN '25-44' THEN 3
                              WHEN '45-64' THEN 4 WHEN '65+' THEN 5 END
           ELSE 7 END AS INTEGER) AS class_code,
         CASE VIC_AGE_GROUP WHEN '<18' THEN 1 WHEN '18-24' THEN 2 WHEN '25-44' THEN 3
                            WHEN '45-64' THEN 4 WHEN '65+' THEN 5 END AS code
  FROM indexed WHERE VIC_AGE_GROUP IN ('<18', '18-24', '25-44', '45-64', '65+')
  GROUP BY cell_id, VIC_AGE_GROUP
)"""

_RACE_PROFILE_CTE = f"""{INDEXED_CTE},
race_profile AS (
  SELECT cell_id, VIC_RACE, count(*) AS n,
         CAST(CASE WHEN count(*) > 1 THEN
           CASE VIC_RACE WHEN 'WHITE' THEN 1 WHEN 'BLACK' THEN 2
                         WHEN 'AMERICAN INDIAN/ALASKAN NATIVE' THEN 3 WHEN 'BLACK HISPANIC' THEN 4
                         WHEN 'WHITE HISPANIC' THEN 5 WHEN 'ASIAN / PACIFIC ISLANDER' THEN 6 END
           ELSE 7 END AS INTEGER) AS class_code,
         CASE VIC_RACE WHEN 'WHITE' THEN 1 WHEN 'BLACK' THEN 2
                       WHEN 'AMERICAN INDIAN/ALASKAN NATIVE' THEN 3 WHEN 'BLACK HISPANIC' THEN 4
                       WHEN 'WHITE HISPANIC' THEN 5 WHEN 'ASIAN / PACIFIC ISLANDER' THEN 6 END AS code
  FROM indexed
  WHERE VIC_RACE IN ('WHITE', 'BLACK', 'AMERICAN INDIAN/ALASKAN NATIVE', 'BLACK HISPANIC',
                     'WHITE HISPANIC', 'ASIAN / PACIFIC ISLANDER')
  GROUP BY cell_id, VIC_RACE
)"""

CELL_AGE_PROFILE_SQL = f"WITH {_AGE_PROFILE_CTE}\nSELECT cell_id, VIC_AGE_GROUP, n, class_code FROM age_profile"

CELL_RACE_PROFILE_SQL = f"WITH {_RACE_PROFILE_CTE}\nSELECT cell_id, VIC_RACE, n, class_code FROM race_profile"

DOMINANT_AGE_BAND_SQL = f"""WITH {_AGE_PROFILE_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY n DESC, code) AS rk FROM age_profile
)
SELECT cell_id, VIC_AGE_GROUP, n, class_code FROM ranked WHERE rk = 1"""

DOMINANT_RACE_SQL = f"""WITH {_RACE_PROFILE_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY n DESC, code) AS rk FROM race_profile
)
SELECT cell_id, VIC_RACE, n, class_code FROM ranked WHERE rk = 1"""

GRID_WHOLE_CELLS_SQL = f"WITH {_GRID_CTE}\nSELECT * FROM grid"

GRID_TRUE_QUARTER_MILE_SQL = """
SELECT r * 123 + c AS cell_id,
       40.49e0 + r * 0.0036182855831731245e0 AS min_lat,
       -74.27e0 + c * 0.004772976287580297e0 AS min_lon,
       40.49e0 + (r + 1) * 0.0036182855831731245e0 AS max_lat,
       -74.27e0 + (c + 1) * 0.004772976287580297e0 AS max_lon
FROM range(118) AS rr(r), range(123) AS cc(c)"""

_COVERING_CTE = """covering AS (
  SELECT r * 321 + c AS cell_id,
         40.49e0 + r * 0.0013970348184950516e0 AS min_lat,
         -74.27e0 + c * 0.0018428656081240786e0 AS min_lon,
         40.49e0 + (r + 1) * 0.0013970348184950516e0 AS max_lat,
         -74.27e0 + (c + 1) * 0.0018428656081240786e0 AS max_lon
  FROM range(308) AS rr(r), range(321) AS cc(c)
)"""

GRID_COVERING_CELLS_SQL = f"""WITH {_COVERING_CTE}
SELECT *, [[min_lon, min_lat], [min_lon, max_lat], [max_lon, max_lat], [max_lon, min_lat], [min_lon, min_lat]]
       AS coordinates
FROM covering"""

_SEX_MAP_CTE = f"""{_SEX_COUNTS_CTE},
sex_map AS (
  SELECT counts.cell_id, total_count, male, female,
         CAST(CASE WHEN female >= 1.5 * male THEN 0
                   WHEN female >= 1.25 * male THEN 1
                   WHEN male >= 1.5 * female THEN 4
                   ELSE 2 END AS INTEGER) AS class_code,
         min_lat, min_lon, max_lat, max_lon
  FROM counts JOIN grid USING (cell_id)
)"""

SEX_CLASS_LAYER_SQL = f"""WITH {_SEX_MAP_CTE},
layer AS (
  SELECT grid.*, CAST(coalesce(sex_map.class_code, 5) AS INTEGER) AS class_code
  FROM grid LEFT JOIN sex_map USING (cell_id)
)
SELECT cell_id, class_code,
       CASE class_code WHEN 0 THEN 'red' WHEN 1 THEN 'pink' WHEN 2 THEN 'white' WHEN 3 THEN 'green'
                       WHEN 4 THEN 'blue' WHEN 5 THEN 'black' END AS colour,
       [[min_lon, min_lat], [min_lon, max_lat], [max_lon, max_lat], [max_lon, min_lat], [min_lon, min_lat]]
       AS coordinates
FROM layer"""

JOIN_WITHIN_GRID_SQL = f"""WITH {_SEX_MAP_CTE},
{_COVERING_CTE}
SELECT covering.cell_id AS polygon_id, sex_map.cell_id, total_count, male, female, class_code,
       [[covering.min_lon, covering.min_lat], [covering.min_lon, covering.max_lat],
        [covering.max_lon, covering.max_lat], [covering.max_lon, covering.min_lat],
        [covering.min_lon, covering.min_lat]] AS coordinates
FROM covering JOIN sex_map
  ON covering.min_lon >= sex_map.min_lon AND covering.max_lon <= sex_map.max_lon
 AND covering.min_lat >= sex_map.min_lat AND covering.max_lat <= sex_map.max_lat"""

CELL_PROFILE_SUMMARY_SQL = f"""WITH {_SEX_MAP_CTE},
age_profile AS (
  SELECT cell_id, VIC_AGE_GROUP, count(*) AS n,
         CASE VIC_AGE_GROUP WHEN '<18' THEN 1 WHEN '18-24' THEN 2 WHEN '25-44' THEN 3
                            WHEN '45-64' THEN 4 WHEN '65+' THEN 5 END AS code
  FROM indexed WHERE VIC_AGE_GROUP IN ('<18', '18-24', '25-44', '45-64', '65+')
  GROUP BY cell_id, VIC_AGE_GROUP
),
race_profile AS (
  SELECT cell_id, VIC_RACE, count(*) AS n,
         CASE VIC_RACE WHEN 'WHITE' THEN 1 WHEN 'BLACK' THEN 2
                       WHEN 'AMERICAN INDIAN/ALASKAN NATIVE' THEN 3 WHEN 'BLACK HISPANIC' THEN 4
                       WHEN 'WHITE HISPANIC' THEN 5 WHEN 'ASIAN / PACIFIC ISLANDER' THEN 6 END AS code
  FROM indexed
  WHERE VIC_RACE IN ('WHITE', 'BLACK', 'AMERICAN INDIAN/ALASKAN NATIVE', 'BLACK HISPANIC',
                     'WHITE HISPANIC', 'ASIAN / PACIFIC ISLANDER')
  GROUP BY cell_id, VIC_RACE
),
top_age AS (
  SELECT cell_id, VIC_AGE_GROUP, CAST(CASE WHEN n > 1 THEN code ELSE 7 END AS INTEGER) AS age_class
  FROM (SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY n DESC, code) AS rk FROM age_profile)
  WHERE rk = 1
),
top_race AS (
  SELECT cell_id, VIC_RACE, CAST(CASE WHEN n > 1 THEN code ELSE 7 END AS INTEGER) AS race_class
  FROM (SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY n DESC, code) AS rk FROM race_profile)
  WHERE rk = 1
)
SELECT sex_map.cell_id, total_count, male, female, class_code AS sex_class,
       top_age.VIC_AGE_GROUP AS age_group, age_class, top_race.VIC_RACE AS race, race_class
FROM sex_map LEFT JOIN top_age USING (cell_id) LEFT JOIN top_race USING (cell_id)"""

_RING = ("[[min_lon, min_lat], [min_lon, max_lat], [max_lon, max_lat], [max_lon, min_lat], "
         "[min_lon, min_lat]] AS coordinates")

AGE_CLASS_LAYER_SQL = f"""WITH {_AGE_PROFILE_CTE},
top AS (
  SELECT cell_id, class_code
  FROM (SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY n DESC, code) AS rk FROM age_profile)
  WHERE rk = 1
),
layer AS (
  SELECT grid.*, CAST(coalesce(top.class_code, 7) AS INTEGER) AS class_code
  FROM grid LEFT JOIN top USING (cell_id)
)
SELECT cell_id, class_code,
       CASE class_code WHEN 1 THEN 'lightblue' WHEN 2 THEN 'lightgreen' WHEN 3 THEN 'orange'
                       WHEN 4 THEN 'darkpurple' WHEN 5 THEN 'pink' WHEN 7 THEN 'black' END AS colour,
       {_RING}
FROM layer"""

RACE_CLASS_LAYER_SQL = f"""WITH {_RACE_PROFILE_CTE},
top AS (
  SELECT cell_id, class_code
  FROM (SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY n DESC, code) AS rk FROM race_profile)
  WHERE rk = 1
),
layer AS (
  SELECT grid.*, CAST(coalesce(top.class_code, 7) AS INTEGER) AS class_code
  FROM grid LEFT JOIN top USING (cell_id)
)
SELECT cell_id, class_code,
       CASE class_code WHEN 1 THEN 'lightgray' WHEN 2 THEN 'darkpurple' WHEN 3 THEN 'beige'
                       WHEN 4 THEN 'darkred' WHEN 5 THEN 'lightred' WHEN 6 THEN 'lightblue'
                       WHEN 7 THEN 'white' END AS colour,
       {_RING}
FROM layer"""

CELL_YEARLY_COUNTS_SQL = f"""WITH {INDEXED_CTE}
SELECT cell_id,
       CAST(year(CASE WHEN regexp_full_match(RPT_DT, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                      THEN try_strptime(RPT_DT, '%m/%d/%Y') END) AS INTEGER) AS year,
       count(*) AS n
FROM indexed GROUP BY ALL"""

PRECINCT_CELL_OVERLAP_SQL = f"""WITH {INDEXED_CTE}
SELECT ADDR_PCT_CD, cell_id, count(*) AS n FROM indexed GROUP BY ALL"""

QUARANTINE_COMPLAINTS_SQL = f"""
WITH marked AS (
  SELECT *, CASE
    WHEN CMPLNT_NUM IS NULL THEN 'missing id'
    WHEN count(*) OVER (PARTITION BY CMPLNT_NUM) > 1 THEN 'repeated id'
    WHEN NOT coalesce({_VALID_FR_DT}, false) THEN 'start date'
    WHEN NOT coalesce(Longitude BETWEEN -76 AND -70 AND Latitude BETWEEN 40 AND 42, false) THEN 'position'
  END AS early
  FROM complaints
),
codes AS (
  SELECT KY_CD FROM marked WHERE early IS NULL AND OFNS_DESC IS NOT NULL AND KY_CD IS NOT NULL
  GROUP BY KY_CD HAVING count(DISTINCT OFNS_DESC) = 2
)
SELECT * FROM (
  SELECT * EXCLUDE (early), CASE
    WHEN early IS NOT NULL THEN early
    WHEN KY_CD IS NULL OR KY_CD NOT IN (SELECT KY_CD FROM codes) THEN 'offense code'
    WHEN SUSP_AGE_GROUP IS NULL
      OR SUSP_AGE_GROUP NOT IN ('<18', '18-24', '25-44', '45-64', '65+', 'UNKNOWN', '(null)') THEN 'suspect age'
  END AS reason
  FROM marked
) WHERE reason IS NOT NULL"""

# Every pair of complaints of a code, compared one by one.
NEAR_REPEAT_PROFILE_SQL = f"""
WITH clean AS ({CLEAN_COMPLAINTS_CORRECTED_SQL}),
{_GRID_CTE},
placed AS (
  SELECT CMPLNT_NUM, KY_CD, strptime(CMPLNT_FR_DT, '%m/%d/%Y') AS day, cell_id // 320 AS r, cell_id % 320 AS c
  FROM clean JOIN grid
    ON Latitude >= min_lat AND Latitude < max_lat AND Longitude >= min_lon AND Longitude < max_lon
  WHERE KY_CD IS NOT NULL
),
pairs AS (
  SELECT a.KY_CD, count(*) FILTER (near) AS near_pairs, count(*) FILTER (soon) AS soon_pairs,
         count(*) FILTER (near AND soon) AS both_pairs
  FROM (
    SELECT a.KY_CD, abs(a.r - b.r) <= 1 AND abs(a.c - b.c) <= 1 AS near,
           abs(date_diff('day', a.day, b.day)) <= 14 AS soon
    FROM placed a JOIN placed b ON a.KY_CD = b.KY_CD AND a.CMPLNT_NUM < b.CMPLNT_NUM
  ) a GROUP BY a.KY_CD
),
counted AS (
  SELECT KY_CD, n, coalesce(near_pairs, 0) AS near_pairs, coalesce(soon_pairs, 0) AS soon_pairs,
         coalesce(both_pairs, 0) AS both_pairs,
         CASE WHEN n > 1 THEN CAST(near_pairs AS DOUBLE) * soon_pairs / (n * (n - 1) / 2) END AS expected
  FROM (SELECT KY_CD, count(*) AS n FROM placed GROUP BY KY_CD) LEFT JOIN pairs USING (KY_CD)
)
SELECT *, CASE WHEN expected > 0 THEN both_pairs / expected END AS ratio FROM counted"""
