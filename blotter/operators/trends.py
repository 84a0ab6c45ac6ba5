"""Yearly series of complaint counts and their reshapes for charts.

A series is a long table ``(year, category, n)``; pairs that never occur are
absent. Counting is a grouped aggregation on (year, category) combined on
the map side, so a dominant category costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.dates import parse_date, report_year
from blotter.session import checkpointed


def yearly_counts(df: DataFrame, category: str, date_col: str = "RPT_DT", drop_null_dates: bool = False) -> DataFrame:
    """Rows per (report year, category value).

    The year is that of the date parsed as ``MM/dd/yyyy``; text that does not
    parse stays under a NULL year. With ``drop_null_dates`` rows whose date is
    SQL NULL are removed first (the offense series does this; the victim
    series keep them). NULL categories form a group of their own.
    """
    if drop_null_dates:
        df = df.where(F.col(date_col).isNotNull())
    keyed = df.select(report_year(date_col).alias("year"), F.col(category))
    return keyed.groupBy("year", category).agg(F.count(F.lit(1)).alias("n"))


def yearly_by_offense(df: DataFrame) -> DataFrame:
    """Offense series, ordered by year then label ascending, NULLs first."""
    series = yearly_counts(df, "OFNS_DESC", drop_null_dates=True)
    return sort_by_keys(series, ["year", "OFNS_DESC"])


def yearly_by_victim(df: DataFrame, category: str) -> DataFrame:
    """Victim attribute series, ordered by year (NULL first) then count descending."""
    return sort_by_frequency(yearly_counts(df, category), category)


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending by the keys, NULLs first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def sort_by_frequency(series: DataFrame, category: str) -> DataFrame:
    """Year ascending (NULL first), then count descending; ties by category."""
    return series.orderBy(F.col("year").asc_nulls_first(), F.col("n").desc(),
                          F.col(category).asc_nulls_first())


def yearly_totals(series: DataFrame) -> DataFrame:
    """Sum of counts per non-NULL year over all categories."""
    return series.where(F.col("year").isNotNull()).groupBy("year").agg(F.sum("n").cast("bigint").alias("n"))


def regroup_series(series: DataFrame, category: str) -> DataFrame:
    """Sum counts per (year, category), merging repeats; NULL keys drop."""
    kept = series.where(F.col("year").isNotNull() & F.col(category).isNotNull())
    return kept.groupBy("year", category).agg(F.sum("n").cast("bigint").alias("n"))


def slice_series(series: DataFrame, category: str, value: str) -> DataFrame:
    """One category value's series ``(year, n)``; the value is matched exactly."""
    return series.where(F.col(category) == F.lit(value)).select("year", "n")


def _distinct_names(names: Sequence[str]) -> list[str]:
    """The names with a number added where an earlier one is the same but for its case."""
    taken: set[str] = set()
    out = []
    for name in names:
        free, n = name, 1
        while free.lower() in taken:
            n += 1
            free = f"{name} ({n})"
        taken.add(free.lower())
        out.append(free)
    return out


def pivot_series(series: DataFrame, category: str, values: Sequence[str] | None = None) -> DataFrame:
    """Year x category matrix of counts; NULL years drop and gaps are 0.

    Passing ``values`` fixes the columns (and skips the pass that finds them).
    Repeated (year, category) pairs are summed. Only the value columns are
    zero-filled, so no NULL year can turn into year 0. Columns stand in the
    order of their labels; a label that repeats an earlier column's name, but
    for its case, gets a number: ``ARSON``, ``arson (2)``. NULL labels have no
    column, yet their years keep a row.
    """
    kept = series.where(F.col("year").isNotNull())
    if values is None:
        # The series is read twice (once to find its values, once to pivot);
        # save it once instead of recomputing it from the raw table.
        kept = checkpointed(kept)
    grouped = kept.groupBy("year")
    if values is None:
        values = [r[0] for r in kept.select(category).where(F.col(category).isNotNull()).distinct().sort(category).collect()]
    pivoted = grouped.pivot(category, list(values))
    wide = pivoted.agg(F.sum("n"))
    # Labels may differ only in case, which Spark's name resolution would find
    # ambiguous; address the pivoted columns by position instead.
    names = _distinct_names(wide.columns)
    wide = wide.toDF(*[f"_c{i}" for i in range(len(names))])
    values_out = [F.coalesce(F.col(f"_c{i}"), F.lit(0)).cast("bigint").alias(names[i]) for i in range(1, len(names))]
    return wide.select(F.col("_c0").alias("year"), *values_out)


def monthly_surges(complaints: DataFrame, by: Sequence[str] = ("ADDR_PCT_CD", "KY_CD"), date_col: str = "RPT_DT") -> DataFrame:
    """``by..., month, n, expected, surge`` for every month in which a precinct has complaints of an offense.

    ``expected`` is the mean of the twelve months before. A month surges when its number lies more than three
    standard errors above that: ``n > expected + 3 * sqrt(expected + 1)``, worked out in whole numbers. Months count only
    if the twelve before them have complaints of any kind, so the first year gives no rows. Rows without a
    valid date or one of the keys are left out.
    """
    day = parse_date(date_col)
    known = day.isNotNull()
    for key in by:
        known = known & F.col(key).isNotNull()
    counts = checkpointed(complaints.where(known).groupBy(*by, (F.year(day) * 12 + F.month(day) - 1).alias("_m")).agg(
        F.count(F.lit(1)).alias("n")))
    year_before = lambda w: w.orderBy("_m").rangeBetween(-12, -1)
    # One row per calendar month: their number is bounded by the calendar.
    months = counts.select("_m").distinct().withColumn("_k", F.count(F.lit(1)).over(year_before(Window.partitionBy())))
    before = F.coalesce(F.sum("n").over(year_before(Window.partitionBy(*by))), F.lit(0))
    rows = counts.withColumn("_s", before).join(F.broadcast(months.where("_k = 12").select("_m")), "_m")
    over = 12 * F.col("n") - F.col("_s")
    return rows.select(*by, F.make_date(F.floor(F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
                       "n", (F.col("_s") / 12).alias("expected"), ((over > 0) & (over * over > 108 * (F.col("_s") + 12))).alias("surge"))
