"""Whether incidents draw further ones close by and soon after (the Knox test)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.grid import GridSpec
from blotter.operators.hotspots import spread_cells
from blotter.session import checkpointed

# A cell and half of those around it: of two cells that touch, one is ahead of the other.
_AHEAD = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def _pairs(rows: DataFrame, by: str, around: str, name: str) -> DataFrame:
    """Unordered pairs per ``by``, where each row stands for ``n`` incidents with ``around`` of them in reach, itself included."""
    return rows.groupBy(by).agg((F.sum(F.col("n") * (F.col(around) - 1)) / 2).cast("long").alias(name))


def near_repeat_profile(incidents: DataFrame, spec: GridSpec, days: int = 14, by: str = "KY_CD") -> DataFrame:
    """Per offense code, pairs of incidents that are near, soon after each other, and both, against chance.

    ``incidents`` has ``by``, ``cell_id`` and ``day`` (a number of days). Near means in the same or touching cells, soon
    at most ``days`` apart. ``expected`` is the number of pairs that would be both if place and time were unrelated,
    ``ratio`` how many times that there are; NULL where it can't be told.

    No pair is ever formed: incidents are counted per code, cell and day, and running sums over the days around each
    count give its partners.
    """
    daily = checkpointed(incidents.groupBy(by, "cell_id", "day").agg(F.count(F.lit(1)).alias("n")))
    soon = lambda *keys: Window.partitionBy(*keys).orderBy("day").rangeBetween(-days, days)

    cells = spread_cells(daily.groupBy(by, "cell_id").agg(F.sum("n").alias("n")), spec)
    near = cells.groupBy(by, "near").agg(F.sum("n").alias("around"), F.sum(F.when(F.col("own"), F.col("n"))).alias("n")).where("n > 0")
    by_day = daily.groupBy(by, "day").agg(F.sum("n").alias("n")).withColumn("around", F.sum("n").over(soon(by)))
    # Incidents from a touching cell are met in one of the two cells only, so they count for both sides there.
    met = F.when(F.col("own"), F.col("n")).otherwise(2 * F.col("n"))
    both = spread_cells(daily, spec, _AHEAD).withColumn("around", F.sum(met).over(soon(by, "near"))).where("own")

    total = daily.groupBy(by).agg(F.sum("n").alias("n"))
    found = total.join(_pairs(near, by, "around", "near_pairs"), by).join(_pairs(by_day, by, "around", "soon_pairs"), by).join(
        _pairs(both, by, "around", "both_pairs"), by)
    every = F.col("n") * (F.col("n") - 1) / 2
    expected = F.try_divide(F.col("near_pairs").cast("double") * F.col("soon_pairs"), every)
    return found.withColumn("expected", expected).withColumn("ratio", F.try_divide("both_pairs", "expected")).select(
        by, "n", "near_pairs", "soon_pairs", "both_pairs", "expected", "ratio")
