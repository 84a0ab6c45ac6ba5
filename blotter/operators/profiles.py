"""Per-cell profiles of indexed complaints.

All profiles are grouped aggregations on the cell id (or the cell id and a
category). Spark combines each group on the map side before the shuffle, so
a cell holding a large share of the complaints costs one partial row per
task, never one oversized task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import presets
from blotter.functions.dates import report_year
from blotter.operators.grid import GridSpec, per_cell
from blotter.operators.spatial import attach_cell_bounds


def cell_sex_counts(indexed: DataFrame, cell_id: str = "cell_id", sex: str = "VIC_SEX") -> DataFrame:
    """Per occupied cell: all rows, rows with sex exactly ``M``, exactly ``F``."""
    return indexed.groupBy(cell_id).agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count(F.when(F.col(sex) == "M", 1)).alias("male"),
        F.count(F.when(F.col(sex) == "F", 1)).alias("female"),
    )


def sex_ratio_class(female: str | Column = "female", male: str | Column = "male",
                    corrected: bool = False) -> Column:
    """Class of a cell's female/male balance, first match wins.

    Default: F >= 1.5M gives 0; F >= 1.25M gives 1; M >= 1.5F gives 4; else 2
    (so a cell with neither gets 0 and 3 never occurs). ``corrected=True``
    adds 5 for a cell with neither and 3 for M >= 1.25F. Ratios are compared as
    integer products (``2F >= 3M``, ``4F >= 5M``) so no rounding enters.
    """
    f = F.col(female) if isinstance(female, str) else female
    m = F.col(male) if isinstance(male, str) else male
    chain = F.when(F.lit(2) * f >= F.lit(3) * m, 0).when(F.lit(4) * f >= F.lit(5) * m, 1)
    chain = chain.when(F.lit(2) * m >= F.lit(3) * f, 4)
    if corrected:
        chain = F.when((f == 0) & (m == 0), 5).when(F.lit(2) * f >= F.lit(3) * m, 0)
        chain = chain.when(F.lit(4) * f >= F.lit(5) * m, 1).when(F.lit(2) * m >= F.lit(3) * f, 4)
        chain = chain.when(F.lit(4) * m >= F.lit(5) * f, 3)
    return chain.otherwise(2).cast("int")


def cell_sex_map(indexed: DataFrame, spec: GridSpec, corrected: bool = False) -> DataFrame:
    """Per occupied cell: counts, sex-ratio class and the cell's bounds."""
    counts = cell_sex_counts(indexed)
    classed = counts.withColumn("class_code", sex_ratio_class("female", "male", corrected))
    return attach_cell_bounds(classed, spec).select(
        "cell_id", "total_count", "male", "female", "class_code",
        "min_lat", "min_lon", "max_lat", "max_lon",
    )


def cell_yearly_counts(indexed: DataFrame, date_col: str = "RPT_DT") -> DataFrame:
    """Per occupied cell and report year: its complaints (unparseable dates under a NULL year)."""
    keyed = indexed.select("cell_id", report_year(date_col).alias("year"))
    return keyed.groupBy("cell_id", "year").agg(F.count(F.lit(1)).alias("n"))


def category_code(col: str | Column, codes: Mapping[str, int]) -> Column:
    """The code of a category value from a literal table; NULL when absent."""
    c = F.col(col) if isinstance(col, str) else col
    pairs = []
    for value, code in codes.items():
        pairs += [F.lit(value), F.lit(int(code))]
    return F.try_element_at(F.create_map(*pairs), c)


def cell_category_profile(indexed: DataFrame, category: str, codes: Mapping[str, int],
                          fallback: int = presets.FALLBACK_CLASS) -> DataFrame:
    """Per (cell, coded category value) present: its rows and a class code.

    Values outside ``codes`` (and NULL) drop. ``class_code`` is the value's
    code when the count exceeds one, else ``fallback``; it is not the cell's
    most common value (see :func:`dominant_category`).
    """
    kept = indexed.where(F.col(category).isin(list(codes)))
    counts = kept.groupBy("cell_id", category).agg(F.count(F.lit(1)).alias("n"))
    cls = F.when(F.col("n") > 1, category_code(category, codes)).otherwise(F.lit(fallback))
    return counts.withColumn("class_code", cls.cast("int"))


def dominant_category(profile: DataFrame, category: str, codes: Mapping[str, int]) -> DataFrame:
    """The row of each cell with the largest count; ties go to the lowest code.

    Uses ``max_by`` over a (count, -code) key in a grouped aggregation, so the
    per-cell pick is combined on the map side like any other aggregate.
    """
    key = F.struct(F.col("n"), (-category_code(category, codes)).alias("neg_code"))
    picked = profile.groupBy("cell_id").agg(
        F.max_by(F.struct(category, "n", "class_code"), key).alias("_top")
    )
    return picked.select("cell_id", "_top.*")


def cell_breakdown(indexed: DataFrame, age: str = "VIC_AGE_GROUP", race: str = "VIC_RACE",
                   sex: str = "VIC_SEX") -> DataFrame:
    """Counts per (cell, coded age band or NULL, coded race or NULL): all rows, ``M`` rows, ``F`` rows.

    Every per-cell profile is a sum over this table, which has at most
    cells x 6 x 7 rows whatever the input size, so several profiles can be
    derived from one scan and one (map-side combined) shuffle.
    """
    keyed = indexed.select(
        "cell_id",
        F.when(F.col(age).isin(list(presets.AGE_CODES)), F.col(age)).alias(age),
        F.when(F.col(race).isin(list(presets.RACE_CODES)), F.col(race)).alias(race),
        F.col(sex),
    )
    return keyed.groupBy("cell_id", age, race).agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count(F.when(F.col(sex) == "M", 1)).alias("male"),
        F.count(F.when(F.col(sex) == "F", 1)).alias("female"),
    )


def sex_map_from_counts(counts: DataFrame, spec: GridSpec) -> DataFrame:
    """The cell sex map, summed from counts per cell and any further keys."""
    sums = counts.groupBy("cell_id").agg(*[F.sum(c).cast("bigint").alias(c)
                                           for c in ("total_count", "male", "female")])
    return attach_cell_bounds(sums.withColumn("class_code", sex_ratio_class()), spec)


def profiles_from_breakdown(breakdown: DataFrame, spec: GridSpec) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sex map, age profile and race profile, each summed from :func:`cell_breakdown`."""
    sex_map = sex_map_from_counts(breakdown, spec)

    def category(col: str, codes: Mapping[str, int]) -> DataFrame:
        counts = (breakdown.where(F.col(col).isin(list(codes))).groupBy("cell_id", col)
                  .agg(F.sum("total_count").cast("bigint").alias("n")))
        cls = F.when(F.col("n") > 1, category_code(col, codes)).otherwise(F.lit(presets.FALLBACK_CLASS))
        return counts.withColumn("class_code", cls.cast("int"))

    return sex_map, category("VIC_AGE_GROUP", presets.AGE_CODES), category("VIC_RACE", presets.RACE_CODES)


def cell_profile_summary(sex_map: DataFrame, age: DataFrame, race: DataFrame,
                         spec: GridSpec | None = None) -> DataFrame:
    """One row per occupied cell: sex counts and class, dominant age and race.

    Given the grid's ``spec``, the age and race tables (at most one row per
    cell) are broadcast when the grid is small enough.
    """
    a = age.select("cell_id", F.col("VIC_AGE_GROUP").alias("age_group"), F.col("class_code").alias("age_class"))
    r = race.select("cell_id", F.col("VIC_RACE").alias("race"), F.col("class_code").alias("race_class"))
    s = sex_map.select("cell_id", "total_count", "male", "female", F.col("class_code").alias("sex_class"))
    if spec is not None:
        a, r = per_cell(a, spec), per_cell(r, spec)
    return s.join(a, "cell_id", "left").join(r, "cell_id", "left")


def precinct_cells(indexed: DataFrame) -> DataFrame:
    """``ADDR_PCT_CD, cell_id, n``: how many indexed complaints each precinct has in each cell."""
    return indexed.groupBy("ADDR_PCT_CD", "cell_id").agg(F.count(F.lit(1)).alias("n"))
