"""Audit and trend jobs against their reference SQL, plus ordering and matrix laws."""

from __future__ import annotations

import pytest

from blotter.functions.dates import is_valid_date
from blotter.operators import trends
from pyspark.sql import functions as F

from blotter.plans import reports, reports_sql
from conftest import assert_same, duck

CASES = [
    ("invalid_dates_by_id", reports.invalid_dates_by_id, reports_sql.INVALID_DATES_BY_ID_SQL),
    ("invalid_date_total", reports.invalid_date_total, reports_sql.INVALID_DATE_TOTAL_SQL),
    ("offense_label_conflicts", reports.offense_label_conflicts, reports_sql.OFFENSE_LABEL_CONFLICTS_SQL),
    ("class_label_conflicts", reports.class_label_conflicts, reports_sql.CLASS_LABEL_CONFLICTS_SQL),
    ("column_domains", reports.column_domains, reports_sql.COLUMN_DOMAINS_SQL),
    ("suspect_null_counts", reports.suspect_null_counts, reports_sql.SUSPECT_NULL_COUNTS_SQL),
    ("suspect_value_counts", reports.suspect_value_counts, reports_sql.SUSPECT_VALUE_COUNTS_SQL),
    ("coordinate_outliers", reports.coordinate_outliers, reports_sql.COORDINATE_OUTLIERS_SQL),
    ("audit_complaints", reports.audit_complaints, reports_sql.AUDIT_COMPLAINTS_SQL),
    ("yearly_by_offense", reports.yearly_by_offense, reports_sql.YEARLY_BY_OFFENSE_SQL),
    ("yearly_totals", reports.yearly_totals, reports_sql.YEARLY_TOTALS_SQL),
    ("yearly_by_victim_age", reports.yearly_by_victim_age, reports_sql.YEARLY_BY_VICTIM_AGE_SQL),
    ("yearly_by_victim_race", reports.yearly_by_victim_race, reports_sql.YEARLY_BY_VICTIM_RACE_SQL),
    ("yearly_by_victim_sex", reports.yearly_by_victim_sex, reports_sql.YEARLY_BY_VICTIM_SEX_SQL),
    ("offense_series_regrouped", reports.offense_series_regrouped, reports_sql.OFFENSE_SERIES_REGROUPED_SQL),
    ("offense_series_slice", reports.offense_series_slice, reports_sql.OFFENSE_SERIES_SLICE_SQL),
    ("yearly_sex_matrix", reports.yearly_sex_matrix, reports_sql.YEARLY_SEX_MATRIX_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_offense_series_order(spark, sf001):
    rows = reports.yearly_by_offense(spark, sf001).collect()
    keys = [((r.year is not None, r.year or 0), (r.OFNS_DESC is not None, r.OFNS_DESC or "")) for r in rows]
    assert keys == sorted(keys)


def test_victim_series_order(spark, sf001):
    rows = reports.yearly_by_victim_sex(spark, sf001).collect()
    keys = [((r.year is not None, r.year or 0), -r.n) for r in rows]
    assert keys == sorted(keys)


def test_offense_matrix_conserves_counts(spark, sf001):
    matrix = reports.yearly_offense_matrix(spark, sf001)
    n_values = len(matrix.columns) - 1
    positional = matrix.toDF("year", *[f"v{i}" for i in range(n_values)])
    total = positional.select(sum(F.col(f"v{i}") for i in range(n_values)).alias("t")).agg(F.sum("t")).first()[0]
    series = reports.yearly_by_offense(spark, sf001).where("year IS NOT NULL AND OFNS_DESC IS NOT NULL")
    assert total == series.agg(F.sum("n")).first()[0]
    assert positional.where("year IS NULL").count() == 0


def test_offense_matrix_survives_parquet(spark, sf001, tmp_path):
    matrix = reports.yearly_offense_matrix(spark, sf001)
    matrix.write.parquet(str(tmp_path / "matrix"))
    back = spark.read.parquet(str(tmp_path / "matrix"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, matrix.collect()))


def test_matrix_columns_differ_without_regard_to_case(spark):
    series = spark.createDataFrame([(2019, "ARSON", 2), (2019, "arson", 3), (2020, None, 1), (2019, "Year", 4)], "year int, label string, n long")
    matrix = trends.pivot_series(series, "label")
    assert matrix.columns == ["year", "ARSON", "Year (2)", "arson (2)"]
    assert sorted(map(tuple, matrix.collect())) == [(2019, 2, 4, 3), (2020, 0, 0, 0)]


def test_a_date_with_a_line_break_is_invalid(spark):
    df = spark.createDataFrame([("01/02/2020\n",), ("01/02/2020",)], "d string")
    assert [r[0] for r in df.select(is_valid_date("d")).collect()] == [False, True]
