"""Data-quality reports on the raw complaint table.

Each report is a small aggregate combined on the map side. The combined
audit unions them into one long table; every report reads only the columns
it needs from the columnar input, and the scalar reports share one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import presets
from blotter.functions.dates import is_invalid_date


def invalid_dates_by_key(df: DataFrame, key: str = "CMPLNT_NUM",
                         cols: Sequence[str] = presets.DATE_COLUMNS) -> DataFrame:
    """Per (date column, key): rows whose date is NULL or does not parse.

    NULL keys form one group. Only groups with at least one invalid row appear.
    """
    tagged = df.select(
        F.col(key),
        F.explode(F.array(*[
            F.when(is_invalid_date(c), F.lit(c)) for c in cols
        ])).alias("date_column"),
    ).where(F.col("date_column").isNotNull())
    return tagged.groupBy("date_column", key).agg(F.count(F.lit(1)).alias("n"))


def invalid_date_total(df: DataFrame, cols: Sequence[str] = presets.DATE_COLUMNS) -> DataFrame:
    """Rows with any of the date columns invalid, each row counted once."""
    any_bad = F.lit(False)
    for c in cols:
        any_bad = any_bad | is_invalid_date(c)
    return df.agg(F.count(F.when(any_bad, 1)).alias("n"))


def label_conflicts(df: DataFrame, code: str, label: str) -> DataFrame:
    """Codes with more than one distinct non-NULL label, and how many.

    Labels are compared exactly; ``(null)`` is a label. NULL codes form one
    group. Distinct pairs are formed with a map-side combine first, so a code
    with a large share of the rows does not concentrate in one task.
    """
    pairs = df.select(code, label).where(F.col(label).isNotNull()).distinct()
    counted = pairs.groupBy(code).agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") > 1)


def distinct_values(df: DataFrame, cols: Sequence[str] = presets.DOMAIN_COLUMNS) -> DataFrame:
    """``(column_name, value)`` for every distinct value of each column, NULL included."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("_kv")).select("_kv.*")
    return stacked.distinct()


def null_counts(df: DataFrame, cols: Sequence[str] = presets.SUSPECT_COLUMNS) -> DataFrame:
    """One row per column: how many rows hold SQL NULL there (zero included)."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in cols
    ])).alias("_kv")).select("_kv.*")


def value_counts(df: DataFrame, cols: Sequence[str] = presets.SUSPECT_COLUMNS) -> DataFrame:
    """Frequency of each non-NULL value of each column."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("_kv")).select("_kv.*").where(F.col("value").isNotNull())
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def range_outliers(df: DataFrame, lat: str = "Latitude", lon: str = "Longitude",
                   lat_range: tuple[float, float] = presets.CLEAN_LAT_RANGE,
                   lon_range: tuple[float, float] = presets.CLEAN_LON_RANGE) -> DataFrame:
    """Counts of latitudes and longitudes outside their ranges; NULL is not an outlier."""
    return df.agg(
        F.count(F.when(~F.col(lat).between(*lat_range), 1)).alias("lat_outliers"),
        F.count(F.when(~F.col(lon).between(*lon_range), 1)).alias("lon_outliers"),
    )


def audit_complaints(raw: DataFrame) -> DataFrame:
    """The seventeen reports as one long table ``(report, column_name, value, n)``.

    Reports: ``invalid_date`` (per date column and id), ``invalid_date_total``,
    ``label_conflict`` (KY_CD and PD_CD, code as decimal text), ``domain``
    (n NULL), ``null_count`` and ``value_count`` (suspect columns) and
    ``outlier`` (Latitude, Longitude). Scalar reports always have a row, zero
    included; grouped reports only list qualifying groups.

    The six scalar reports come from one aggregation; each grouped report is
    its own map-side-combined aggregation that reads only its columns from the
    columnar input, so the reports together read each column about once.
    """
    def long(df: DataFrame, report: str, column_name: Column, value: Column, n: Column) -> DataFrame:
        return df.select(F.lit(report).alias("report"), column_name.cast("string").alias("column_name"),
                         value.cast("string").alias("value"), n.cast("bigint").alias("n"))

    invalid = long(invalid_dates_by_key(raw), "invalid_date", F.col("date_column"), F.col("CMPLNT_NUM"), F.col("n"))
    any_invalid = F.lit(False)
    for c in presets.DATE_COLUMNS:
        any_invalid = any_invalid | is_invalid_date(c)
    scalar_specs = [("invalid_date_total", None, any_invalid)]
    scalar_specs += [("null_count", c, F.col(c).isNull()) for c in presets.SUSPECT_COLUMNS]
    scalar_specs += [("outlier", "Latitude", ~F.col("Latitude").between(*presets.CLEAN_LAT_RANGE)),
                     ("outlier", "Longitude", ~F.col("Longitude").between(*presets.CLEAN_LON_RANGE))]
    counts = raw.agg(*[F.count(F.when(cond, 1)).alias(f"_s{i}") for i, (_, _, cond) in enumerate(scalar_specs)])
    scalars = counts.select(F.explode(F.array(*[
        F.struct(F.lit(report).alias("report"), F.lit(c).cast("string").alias("column_name"),
                 F.lit(None).cast("string").alias("value"), F.col(f"_s{i}").cast("bigint").alias("n"))
        for i, (report, c, _) in enumerate(scalar_specs)
    ])).alias("_r")).select("_r.*")
    labels = [long(label_conflicts(raw, code, lab), "label_conflict", F.lit(code), F.col(code), F.col("n"))
              for code, lab in (("KY_CD", "OFNS_DESC"), ("PD_CD", "PD_DESC"))]
    domains = long(distinct_values(raw, presets.DOMAIN_COLUMNS), "domain", F.col("column_name"), F.col("value"),
                   F.lit(None))
    values = long(value_counts(raw, presets.SUSPECT_COLUMNS), "value_count", F.col("column_name"), F.col("value"),
                  F.col("n"))
    out = invalid
    for part in [scalars, *labels, domains, values]:
        out = out.unionByName(part)
    return out
