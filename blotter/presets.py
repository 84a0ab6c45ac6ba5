"""Constants of the complaint analysis.

Operators take these as arguments; this module only gathers the values the
standard jobs use, so that a team can re-run the jobs on another city by
passing different values.
"""

from __future__ import annotations

# Plausible city box used by the cleaning job, in degrees (inclusive).
CLEAN_LAT_RANGE = (40.0, 42.0)
CLEAN_LON_RANGE = (-76.0, -70.0)

# Analysis grid box in degrees and its nominal cell size in miles.
GRID_SOUTH = 40.49
GRID_NORTH = 40.92
GRID_WEST = -74.27
GRID_EAST = -73.68
GRID_CELL_MILES = 0.25

# Kilometres per mile and the mean Earth radius in kilometres.
KM_PER_MILE = 1.60934
EARTH_RADIUS_KM = 6371.0

# Date format of every complaint date column.
DATE_FORMAT = "MM/dd/yyyy"

# Text sentinels for missing values in the raw export.
NULL_TEXT = "(null)"
UNKNOWN = "UNKNOWN"

# The 21 raw complaint columns, in export order.
RAW_COLUMNS = (
    "CMPLNT_NUM", "CMPLNT_FR_DT", "CMPLNT_FR_TM", "CMPLNT_TO_DT", "ADDR_PCT_CD",
    "RPT_DT", "KY_CD", "OFNS_DESC", "PD_CD", "PD_DESC", "CRM_ATPT_CPTD_CD",
    "LAW_CAT_CD", "BORO_NM", "SUSP_AGE_GROUP", "SUSP_RACE", "SUSP_SEX",
    "Latitude", "Longitude", "VIC_AGE_GROUP", "VIC_RACE", "VIC_SEX",
)

# The 19 columns kept by the full cleaning job (end date and offense level drop).
CLEAN_COLUMNS = tuple(c for c in RAW_COLUMNS if c not in ("CMPLNT_TO_DT", "LAW_CAT_CD"))

# The three date columns audited for validity.
DATE_COLUMNS = ("CMPLNT_FR_DT", "CMPLNT_TO_DT", "RPT_DT")

# Audited domains, NULL-count and value-count columns.
DOMAIN_COLUMNS = ("CRM_ATPT_CPTD_CD", "LAW_CAT_CD", "BORO_NM")
SUSPECT_COLUMNS = ("SUSP_AGE_GROUP", "SUSP_RACE", "SUSP_SEX")

# Suspect age values kept by the cleaning job.
SUSPECT_AGE_ALLOWED = ("<18", "18-24", "25-44", "45-64", "65+", "UNKNOWN", "(null)")

# Offense labels forced by code when cleaning as intended.
LABEL_OVERRIDES = {
    116: "SEX CRIMES",
    124: "KIDNAPPING & RELATED OFFENSES",
    125: "NYS LAWS-UNCLASSIFIED FELONY",
    343: "THEFT OF SERVICES",
    364: "OTHER STATE LAWS (NON PENAL LAW)",
}

# Victim age band codes; 7 is the fallback class.
AGE_CODES = {"<18": 1, "18-24": 2, "25-44": 3, "45-64": 4, "65+": 5}
# Victim race codes; 7 is the fallback class.
RACE_CODES = {
    "WHITE": 1,
    "BLACK": 2,
    "AMERICAN INDIAN/ALASKAN NATIVE": 3,
    "BLACK HISPANIC": 4,
    "WHITE HISPANIC": 5,
    "ASIAN / PACIFIC ISLANDER": 6,
}
FALLBACK_CLASS = 7

# Map colours by class code.
SEX_PALETTE = {0: "red", 1: "pink", 2: "white", 3: "green", 4: "blue", 5: "black"}
RACE_PALETTE = {1: "lightgray", 2: "darkpurple", 3: "beige", 4: "darkred", 5: "lightred",
                6: "lightblue", 7: "white"}
AGE_PALETTE = {1: "lightblue", 2: "lightgreen", 3: "orange", 4: "darkpurple", 5: "pink",
               7: "black"}
# Class given to grid cells with no complaints on the sex layer.
EMPTY_SEX_CLASS = 5

# Route scoring: every this many decoded points of a step is sampled.
ROUTE_SAMPLE_STRIDE = 100
MISSING_PARAMETERS = "Missing parameters"
MALFORMED_POLYLINE = "Malformed polyline"

# Offense label the trend charts slice by default.
DEFAULT_SLICE_LABEL = "ADMINISTRATIVE CODE"

# A cell belongs to a hotspot from this score: 99% confidence, both sides of the normal distribution.
HOTSPOT_Z = 2.576

# Columns in which two reports of the same incident agree.
SAME_INCIDENT = ("KY_CD", "CMPLNT_FR_DT", "VIC_AGE_GROUP", "VIC_RACE", "VIC_SEX")

# Code columns and the columns that hold their labels.
CODED_LABELS = {"KY_CD": "OFNS_DESC", "PD_CD": "PD_DESC"}
