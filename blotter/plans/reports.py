"""Audit reports and yearly trend jobs over the raw complaint table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import presets
from blotter.operators import audit, cleaning, labels, trends
from blotter.session import scratch_path
from blotter.sources.csv import scan_result_csv, sink_csv
from blotter.sources.tables import read_complaints, table_path


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_complaints(spark, table_path(tables_dir, "complaints"))


# --- audit -----------------------------------------------------------------

def invalid_dates_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date column and complaint id, the rows whose date is missing or unparseable."""
    return audit.invalid_dates_by_key(_raw(spark, tables_dir), "CMPLNT_NUM", presets.DATE_COLUMNS)


def invalid_date_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with at least one invalid date."""
    return audit.invalid_date_total(_raw(spark, tables_dir))


def offense_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offense codes with more than one distinct label."""
    return audit.label_conflicts(_raw(spark, tables_dir), "KY_CD", "OFNS_DESC")


def class_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classification codes with more than one distinct description."""
    return audit.label_conflicts(_raw(spark, tables_dir), "PD_CD", "PD_DESC")


def column_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of the completion flag, offense level and borough."""
    return audit.distinct_values(_raw(spark, tables_dir), presets.DOMAIN_COLUMNS)


def suspect_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL NULLs in the suspect age, race and sex columns."""
    return audit.null_counts(_raw(spark, tables_dir), presets.SUSPECT_COLUMNS)


def suspect_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each non-NULL suspect age, race and sex value."""
    return audit.value_counts(_raw(spark, tables_dir), presets.SUSPECT_COLUMNS)


def coordinate_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latitudes and longitudes outside the plausible city range."""
    return audit.range_outliers(_raw(spark, tables_dir))


def audit_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seventeen audit reports in one long table, from one scan."""
    return audit.audit_complaints(_raw(spark, tables_dir))


# --- trends ----------------------------------------------------------------

def yearly_by_offense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints per report year and offense label, ordered by year then label."""
    return trends.yearly_by_offense(_raw(spark, tables_dir))


def _offense_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offense series unordered, for the reshapes that regroup it anyway."""
    return trends.yearly_counts(_raw(spark, tables_dir), "OFNS_DESC", drop_null_dates=True)


def yearly_by_victim_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints per report year and victim age group."""
    return trends.yearly_by_victim(_raw(spark, tables_dir), "VIC_AGE_GROUP")


def yearly_by_victim_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints per report year and victim race."""
    return trends.yearly_by_victim(_raw(spark, tables_dir), "VIC_RACE")


def yearly_by_victim_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints per report year and victim sex."""
    return trends.yearly_by_victim(_raw(spark, tables_dir), "VIC_SEX")


def yearly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints per report year over all offense labels."""
    return trends.yearly_totals(_offense_series(spark, tables_dir))


def offense_series_regrouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offense series regrouped by (year, label), NULL keys dropped."""
    return trends.regroup_series(_offense_series(spark, tables_dir), "OFNS_DESC")


def offense_series_slice(spark: SparkSession, tables_dir: str,
                         label: str = presets.DEFAULT_SLICE_LABEL) -> DataFrame:
    """One offense label's yearly series."""
    return trends.slice_series(_offense_series(spark, tables_dir), "OFNS_DESC", label)


def yearly_offense_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year x offense label matrix, gaps 0; NULL years have no row and NULL labels no column."""
    return trends.pivot_series(_offense_series(spark, tables_dir), "OFNS_DESC")


def yearly_sex_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year x victim sex matrix for the F and M series, gaps 0."""
    series = trends.yearly_counts(_raw(spark, tables_dir), "VIC_SEX")
    return trends.pivot_series(series, "VIC_SEX", ["F", "M"])


# --- series exchange ---------------------------------------------------------

SERIES_JOBS = {
    "offense": (yearly_by_offense, "OFNS_DESC"),
    "victim_age": (yearly_by_victim_age, "VIC_AGE_GROUP"),
    "victim_race": (yearly_by_victim_race, "VIC_RACE"),
    "victim_sex": (yearly_by_victim_sex, "VIC_SEX"),
}


def series_schema(category: str) -> T.StructType:
    """Schema of a yearly series as the series jobs write it."""
    return T.StructType([
        T.StructField("year", T.IntegerType()),
        T.StructField(category, T.StringType()),
        T.StructField("n", T.LongType()),
    ])


def reload_series_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the four yearly series as header CSV, then reload them typed.

    This is the hand-off to charting tools: each series is written as CSV
    part files under a fresh folder of the shared checkpoint area and read
    back with :func:`blotter.sources.csv.scan_result_csv`, which drops header
    lines repeated inside a file. Returns ``series, year, category, n``.
    """
    run = scratch_path(spark, "series_csv")
    parts = []
    for name, (job, category) in SERIES_JOBS.items():
        path = os.path.join(run, name)
        sink_csv(job(spark, tables_dir), path, header=True)
        typed = scan_result_csv(spark, path, series_schema(category))
        parts.append(typed.select(F.lit(name).alias("series"), "year",
                                  F.col(category).alias("category"), "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def precinct_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each precinct's monthly complaints of an offense against the year before, with the months that surge."""
    return trends.monthly_surges(cleaning.clean_complaints(_raw(spark, tables_dir), corrected=True))


def label_code_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spelling variants of all offense and classification labels, with one standard label per group."""
    return labels.label_code_book(_raw(spark, tables_dir))
