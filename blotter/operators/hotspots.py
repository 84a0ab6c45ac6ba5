"""Hotspots: grid cells that hold, with the cells around them, more incidents than chance would give."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import presets
from blotter.operators.grid import GridSpec
from blotter.operators.groups import linked_groups
from blotter.session import checkpointed

_AROUND = [(r, c) for r in (-1, 0, 1) for c in (-1, 0, 1)]


def spread_cells(cells: DataFrame, spec: GridSpec, around: Sequence[tuple[int, int]] = _AROUND) -> DataFrame:
    """Each row once for its own cell and each of the up to eight cells around it (``near``), with ``own`` on its own.

    ``around`` lists the steps in rows and columns to these cells, if only some are wanted.
    """
    steps = F.array(*[F.struct(F.lit(r).alias("r"), F.lit(c).alias("c")) for r, c in around])
    row, col = spec.row_of(F.col("cell_id")) + F.col("_s.r"), spec.col_of(F.col("cell_id")) + F.col("_s.c")
    inside = row.between(0, spec.rows - 1) & col.between(0, spec.cols - 1)
    moved = cells.select("*", F.explode(steps).alias("_s")).where(inside)
    own = (F.col("_s.r") == 0) & (F.col("_s.c") == 0)
    return moved.withColumns({"near": row * F.lit(spec.cols) + col, "own": own}).drop("_s")


def hotspot_scores(counts: DataFrame, spec: GridSpec) -> DataFrame:
    """``cell_id, n, z`` for every cell of the grid with incidents in it or in a cell around it.

    ``counts`` has ``cell_id`` and ``n`` for the occupied cells; all others count 0. ``z`` is the Getis-Ord
    Gi* score: how far the sum over a cell and its neighbours lies above what the whole grid's mean
    gives, in standard deviations. There are no rows when all cells hold the same number.
    """
    total = counts.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares")).first()
    cells = spec.n_cells
    mean = (total["n"] or 0) / cells
    deviation = math.sqrt(max(0.0, (total["squares"] or 0) / cells - mean * mean))
    near = spread_cells(counts.select("cell_id", "n"), spec)
    blocks = near.groupBy("near").agg(F.sum("n").alias("_sum"), F.sum(F.when(F.col("own"), F.col("n"))).alias("n"))
    blocks = blocks.withColumnRenamed("near", "cell_id").where(F.lit(deviation > 0))
    span = lambda at, last: 3 - (at == 0).cast("int") - (at == last).cast("int")
    size = span(spec.row_of(F.col("cell_id")), spec.rows - 1) * span(spec.col_of(F.col("cell_id")), spec.cols - 1)
    error = F.lit(deviation) * F.sqrt((F.lit(float(cells)) * size - size * size) / F.lit(cells - 1.0))
    z = F.try_divide(F.col("_sum") - F.lit(mean) * size, error)
    return blocks.select("cell_id", F.coalesce("n", F.lit(0)).cast("long").alias("n"), z.alias("z"))


def find_hotspots(indexed: DataFrame, spec: GridSpec, least_z: float = presets.HOTSPOT_Z) -> DataFrame:
    """``cell_id, n, z, hotspot_id`` for every cell of the grid that scores at least ``least_z``.

    ``indexed`` has one row per incident with its ``cell_id``. Hot cells that touch at a side or corner, also
    through others, are one hotspot, named by its smallest cell id. After the first grouping every table is
    bounded by the grid.
    """
    counts = checkpointed(indexed.groupBy("cell_id").agg(F.count(F.lit(1)).alias("n")))
    hot = checkpointed(hotspot_scores(counts, spec).where(F.col("z") >= least_z))
    pairs = spread_cells(hot.select("cell_id"), spec).where("near <= cell_id")
    links = pairs.join(hot.select(F.col("cell_id").alias("near")), "near").select(
        F.col("cell_id").alias("a"), F.col("near").alias("b"))
    groups = linked_groups(links).select(F.col("id").alias("cell_id"), F.col("group_id").alias("hotspot_id"))
    return hot.join(groups, "cell_id").select("cell_id", "n", "z", "hotspot_id")
