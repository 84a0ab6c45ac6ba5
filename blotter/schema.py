"""Declared schemas of the input tables.

Reading with a declared schema skips inference scans and binds columns by name,
so extra columns in a raw export are ignored rather than shifting types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_STR = T.StringType()
_INT = T.IntegerType()
_DBL = T.DoubleType()

COMPLAINTS = T.StructType([
    T.StructField("CMPLNT_NUM", _STR),
    T.StructField("CMPLNT_FR_DT", _STR),
    T.StructField("CMPLNT_FR_TM", _STR),
    T.StructField("CMPLNT_TO_DT", _STR),
    T.StructField("ADDR_PCT_CD", _INT),
    T.StructField("RPT_DT", _STR),
    T.StructField("KY_CD", _INT),
    T.StructField("OFNS_DESC", _STR),
    T.StructField("PD_CD", _INT),
    T.StructField("PD_DESC", _STR),
    T.StructField("CRM_ATPT_CPTD_CD", _STR),
    T.StructField("LAW_CAT_CD", _STR),
    T.StructField("BORO_NM", _STR),
    T.StructField("SUSP_AGE_GROUP", _STR),
    T.StructField("SUSP_RACE", _STR),
    T.StructField("SUSP_SEX", _STR),
    T.StructField("Latitude", _DBL),
    T.StructField("Longitude", _DBL),
    T.StructField("VIC_AGE_GROUP", _STR),
    T.StructField("VIC_RACE", _STR),
    T.StructField("VIC_SEX", _STR),
])

_LATLNG = T.StructType([T.StructField("lat", _DBL), T.StructField("lng", _DBL)])
_STEP = T.StructType([
    T.StructField("polyline", T.StructType([T.StructField("points", _STR)])),
])
_LEG = T.StructType([T.StructField("steps", T.ArrayType(_STEP))])
ROUTE = T.StructType([
    T.StructField("bounds", T.StructType([
        T.StructField("southwest", _LATLNG),
        T.StructField("northeast", _LATLNG),
    ])),
    T.StructField("legs", T.ArrayType(_LEG)),
])

DIRECTIONS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("origin", _STR),
    T.StructField("destination", _STR),
    T.StructField("travelMode", _STR),
    T.StructField("status", _STR),
    T.StructField("routes", T.ArrayType(ROUTE)),
])

AREA_FEATURES = T.StructType([
    T.StructField("feature_id", T.LongType()),
    T.StructField("layer", _STR),
    T.StructField("source_file", _STR),
    T.StructField("feature", _STR),
])
