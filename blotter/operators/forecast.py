"""Forecast of the incidents in each grid cell for the latest report year.

A single year's count in a small cell is mostly chance, so repeating it is a poor forecast. The
model shrinks it towards two steadier figures: the cell's mean over the last years and the mean of all
cells. All three are first scaled to the total that the city's trend leads to expect. How much each one
weighs is fitted by least squares on earlier years, each forecast from the years before it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import checkpointed

# Years that the means and the trend look back, and years that the weights are fitted on.
LOOKBACK, FITTED = 6, 6


def _expected_total(totals: list[int]) -> float:
    """Next year's total from earlier ones, latest first: the last one plus the mean yearly change."""
    known = totals[:LOOKBACK]
    while known and not known[-1]:
        known.pop()
    if len(known) < 2:
        return float(known[0]) if known else 0.0
    return max(0.0, known[0] + (known[0] - known[-1]) / (len(known) - 1))


def _figures(ago: int, totals: list[int], cells: int) -> list[Column]:
    """The scaled figures for the year ``ago`` years before the target: last count, summed count, mean of the ``cells`` seen before."""
    before = totals[ago + 1 : ago + 1 + LOOKBACK]
    expected = _expected_total(totals[ago + 1 :])
    scale = lambda total: expected / total if total else 0.0
    last = F.col("counts")[ago + 1] * F.lit(scale(before[0]))
    summed = F.aggregate(F.slice("counts", ago + 2, LOOKBACK), F.lit(0).cast("long"), lambda x, y: x + y)
    return [last, summed * F.lit(scale(sum(before))), F.lit(expected / max(1, cells))]


def _fit_weights(history: DataFrame, totals: list[int], cells: list[int]) -> np.ndarray:
    """Weights of the three figures with the least squared error over the earlier years, from one pass over the cells."""
    sums = []
    for ago in range(1, FITTED + 1):
        if any(totals[ago + 1 :]):
            x, y = _figures(ago, totals, cells[ago]), F.col("counts")[ago].cast("double")
            seen = F.col("first_ago") >= ago  # by the end of that year, as the cells of the target year are
            sums += [F.sum(F.when(seen, p * q)) for p in x for q in (*x, y)]
    if not sums:
        return np.array([1.0, 0.0, 0.0])
    row = history.agg(*[total.alias(str(i)) for i, total in enumerate(sums)]).first()
    table = np.array([v or 0.0 for v in row]).reshape(-1, 3, 4).sum(axis=0)
    return np.linalg.lstsq(table[:, :3], table[:, 3], rcond=1e-9)[0]


def forecast_cells(indexed: DataFrame, year: str = "year") -> DataFrame:
    """``cell_id, year, actual, predicted`` for every cell of ``indexed``, for its latest year.

    ``indexed`` has one row per incident with its ``cell_id`` and report year. ``predicted`` follows from the
    years before the latest one alone and is never negative; with a single year before it, that year's
    count is repeated, with none it is 0. The incidents are read once; every later table has one row per cell.
    """
    yearly = checkpointed(indexed.groupBy("cell_id", year).agg(F.count(F.lit(1)).alias("n")))
    target = yearly.agg(F.max(year)).first()[0]
    years = LOOKBACK + FITTED + 1
    ago = F.lit(target) - F.col(year)
    counts = F.array(*[F.coalesce(F.sum(F.when(ago == k, F.col("n"))), F.lit(0)) for k in range(years)])
    history = checkpointed(yearly.groupBy("cell_id").agg(counts.alias("counts"), F.max(ago).alias("first_ago")))
    totals = [F.sum(F.col("counts")[k]).alias(f"n{k}") for k in range(years)]
    cells = [F.count(F.when(F.col("first_ago") > k, 1)).alias(f"cells{k}") for k in range(years)]
    known = [n or 0 for n in history.agg(*totals, *cells).first()]
    totals, cells = known[:years], known[years:]
    weights = _fit_weights(history, totals, cells)
    predicted = sum((F.lit(float(w)) * x for w, x in zip(weights, _figures(0, totals, cells[0]))), F.lit(0.0))
    return history.select("cell_id", F.lit(target).cast("int").alias("year"), F.col("counts")[0].alias("actual"),
                          F.greatest(F.lit(0.0), predicted).alias("predicted"))
