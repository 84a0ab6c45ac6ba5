"""Reference SQL (DuckDB dialect) for the audit and trend jobs, over a view ``complaints``."""

from blotter.plans.cells_sql import CLEAN_COMPLAINTS_CORRECTED_SQL


def _parsed(col: str) -> str:
    """The date of ``col`` when it is exactly MM/dd/yyyy and real, else NULL."""
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN try_strptime({col}, '%m/%d/%Y') END")


def _invalid(col: str) -> str:
    return f"({_parsed(col)}) IS NULL"


_YEAR = f"CAST(year({_parsed('RPT_DT')}) AS INTEGER)"

INVALID_DATES_BY_ID_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS date_column, CMPLNT_NUM, count(*) AS n FROM complaints "
    f"WHERE {_invalid(c)} GROUP BY CMPLNT_NUM"
    for c in ("CMPLNT_FR_DT", "CMPLNT_TO_DT", "RPT_DT")
)

INVALID_DATE_TOTAL_SQL = (
    "SELECT count(*) FILTER (WHERE "
    + " OR ".join(_invalid(c) for c in ("CMPLNT_FR_DT", "CMPLNT_TO_DT", "RPT_DT"))
    + ") AS n FROM complaints"
)

OFFENSE_LABEL_CONFLICTS_SQL = """
SELECT KY_CD, count(DISTINCT OFNS_DESC) AS n FROM complaints
GROUP BY KY_CD HAVING count(DISTINCT OFNS_DESC) > 1"""

CLASS_LABEL_CONFLICTS_SQL = """
SELECT PD_CD, count(DISTINCT PD_DESC) AS n FROM complaints
GROUP BY PD_CD HAVING count(DISTINCT PD_DESC) > 1"""

COLUMN_DOMAINS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM complaints"
    for c in ("CRM_ATPT_CPTD_CD", "LAW_CAT_CD", "BORO_NM")
)

SUSPECT_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n FROM complaints"
    for c in ("SUSP_AGE_GROUP", "SUSP_RACE", "SUSP_SEX")
)

SUSPECT_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM complaints "
    f"WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in ("SUSP_AGE_GROUP", "SUSP_RACE", "SUSP_SEX")
)

COORDINATE_OUTLIERS_SQL = """
SELECT count(*) FILTER (WHERE Latitude NOT BETWEEN 40 AND 42) AS lat_outliers,
       count(*) FILTER (WHERE Longitude NOT BETWEEN -76 AND -70) AS lon_outliers
FROM complaints"""

AUDIT_COMPLAINTS_SQL = f"""
SELECT 'invalid_date' AS report, date_column AS column_name, CMPLNT_NUM AS value, n
FROM ({INVALID_DATES_BY_ID_SQL})
UNION ALL
SELECT 'invalid_date_total', NULL, NULL, n FROM ({INVALID_DATE_TOTAL_SQL})
UNION ALL
SELECT 'label_conflict', 'KY_CD', CAST(KY_CD AS VARCHAR), n FROM ({OFFENSE_LABEL_CONFLICTS_SQL})
UNION ALL
SELECT 'label_conflict', 'PD_CD', CAST(PD_CD AS VARCHAR), n FROM ({CLASS_LABEL_CONFLICTS_SQL})
UNION ALL
SELECT 'domain', column_name, value, NULL FROM ({COLUMN_DOMAINS_SQL})
UNION ALL
SELECT 'null_count', column_name, NULL, n FROM ({SUSPECT_NULL_COUNTS_SQL})
UNION ALL
SELECT 'value_count', column_name, value, n FROM ({SUSPECT_VALUE_COUNTS_SQL})
UNION ALL
SELECT 'outlier', 'Latitude', NULL, lat_outliers FROM ({COORDINATE_OUTLIERS_SQL})
UNION ALL
SELECT 'outlier', 'Longitude', NULL, lon_outliers FROM ({COORDINATE_OUTLIERS_SQL})"""

YEARLY_BY_OFFENSE_SQL = f"""
SELECT {_YEAR} AS year, OFNS_DESC, count(*) AS n FROM complaints
WHERE RPT_DT IS NOT NULL GROUP BY ALL"""

YEARLY_TOTALS_SQL = f"""
SELECT year, CAST(sum(n) AS BIGINT) AS n FROM ({YEARLY_BY_OFFENSE_SQL})
WHERE year IS NOT NULL GROUP BY year"""

YEARLY_BY_VICTIM_AGE_SQL = f"SELECT {_YEAR} AS year, VIC_AGE_GROUP, count(*) AS n FROM complaints GROUP BY ALL"
YEARLY_BY_VICTIM_RACE_SQL = f"SELECT {_YEAR} AS year, VIC_RACE, count(*) AS n FROM complaints GROUP BY ALL"
YEARLY_BY_VICTIM_SEX_SQL = f"SELECT {_YEAR} AS year, VIC_SEX, count(*) AS n FROM complaints GROUP BY ALL"

OFFENSE_SERIES_REGROUPED_SQL = f"""
SELECT year, OFNS_DESC, CAST(sum(n) AS BIGINT) AS n FROM ({YEARLY_BY_OFFENSE_SQL})
WHERE year IS NOT NULL AND OFNS_DESC IS NOT NULL GROUP BY year, OFNS_DESC"""

OFFENSE_SERIES_SLICE_SQL = f"""
SELECT year, n FROM ({YEARLY_BY_OFFENSE_SQL}) WHERE OFNS_DESC = 'ADMINISTRATIVE CODE'"""

YEARLY_SEX_MATRIX_SQL = f"""
SELECT year,
       CAST(coalesce(sum(n) FILTER (WHERE VIC_SEX = 'F'), 0) AS BIGINT) AS F,
       CAST(coalesce(sum(n) FILTER (WHERE VIC_SEX = 'M'), 0) AS BIGINT) AS M
FROM ({YEARLY_BY_VICTIM_SEX_SQL}) WHERE year IS NOT NULL GROUP BY year"""

PRECINCT_SURGES_SQL = f"""
WITH clean AS ({CLEAN_COMPLAINTS_CORRECTED_SQL}),
dated AS (
  SELECT ADDR_PCT_CD, KY_CD, date_trunc('month', {_parsed('RPT_DT')}) AS month
  FROM clean WHERE ADDR_PCT_CD IS NOT NULL AND KY_CD IS NOT NULL AND ({_parsed('RPT_DT')}) IS NOT NULL
),
counts AS (SELECT ADDR_PCT_CD, KY_CD, month, count(*) AS n FROM dated GROUP BY ALL),
months AS (SELECT DISTINCT month FROM counts),
full_years AS (
  SELECT a.month FROM months a JOIN months b ON b.month < a.month AND b.month >= a.month - INTERVAL 12 MONTH
  GROUP BY a.month HAVING count(*) = 12
),
before AS (
  SELECT a.ADDR_PCT_CD, a.KY_CD, a.month, a.n, CAST(coalesce(sum(b.n), 0) AS BIGINT) AS s
  FROM counts a LEFT JOIN counts b ON a.ADDR_PCT_CD = b.ADDR_PCT_CD AND a.KY_CD = b.KY_CD
    AND b.month < a.month AND b.month >= a.month - INTERVAL 12 MONTH
  WHERE a.month IN (SELECT month FROM full_years)
  GROUP BY ALL
)
SELECT ADDR_PCT_CD, KY_CD, CAST(month AS DATE) AS month, n, s / 12 AS expected,
       12 * n > s AND (12 * n - s) * (12 * n - s) > 108 * (s + 12) AS surge
FROM before"""
