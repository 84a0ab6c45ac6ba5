"""Point-in-rectangle operators.

Spark plans a range join (``a <= x AND x <= b`` on both axes) as a nested
loop. For a regular grid the containing cells follow from arithmetic:
``floor((x - origin) / step)`` and its two neighbours are the only candidates
on each axis, and the exact edge test picks those whose closed (or
half-open) interval holds the point. The candidates are generated per row
and exploded, so assignment is a narrow, codegen-friendly projection with no
join and no shuffle. The neighbours cover both rounding of the division and
points lying exactly on a shared edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.grid import GridSpec, per_cell


_TMP = ("_cell_rb", "_cell_cb", "_cell_r0", "_cell_r1", "_cell_c0", "_cell_c1")


def _axis_range(x: Column, base: Column, origin: float, step: float, n: int,
                closed: bool) -> tuple[Column, Column]:
    """First and last index ``i`` in ``[0, n)`` whose interval on one axis holds ``x``.

    ``base`` is ``floor((x - origin) / step)``; only it and its two
    neighbours can qualify, and with closed intervals two adjacent indices
    qualify when ``x`` lies exactly on their shared edge. Both are NULL when
    no interval holds ``x``.
    """
    def holds(i: Column) -> Column:
        lo = F.lit(origin) + i.cast("double") * F.lit(step)
        hi = F.lit(origin) + (i + 1).cast("double") * F.lit(step)
        upper = (x <= hi) if closed else (x < hi)
        return (i >= 0) & (i < n) & (lo <= x) & upper

    below, above = base - 1, base + 1
    first = F.when(holds(below), below).when(holds(base), base).when(holds(above), above)
    last = F.when(holds(above), above).when(holds(base), base).when(holds(below), below)
    return first, last


def with_cell_range(df: DataFrame, spec: GridSpec, lat: str | Column, lon: str | Column,
                    edges: str = "closed") -> DataFrame:
    """Add the row range ``_cell_r0.._cell_r1`` and column range ``_cell_c0.._cell_c1``
    of the grid cells containing each point (NULL when none).

    ``edges='closed'``: a point on a shared edge lies in 2 cells, on a shared
    corner in 4. ``edges='half_open'``: intervals are ``[lo, hi)`` and each
    point lies in at most one cell. Plain arithmetic and CASE expressions in
    staged projections, so the work compiles into generated code and each
    intermediate is computed once. Points far off the grid (including huge
    coordinates) never reach the index arithmetic.
    """
    if edges not in ("closed", "half_open"):
        raise ValueError("edges must be 'closed' or 'half_open'")
    closed = edges == "closed"
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    on_grid = (
        lat.between(spec.lat0 - spec.dlat, spec.lat0 + (spec.rows + 1) * spec.dlat)
        & lon.between(spec.lon0 - spec.dlon, spec.lon0 + (spec.cols + 1) * spec.dlon)
    )
    staged = df.withColumns({
        "_cell_lat": F.when(on_grid, lat),
        "_cell_lon": F.when(on_grid, lon),
    }).withColumns({
        "_cell_rb": F.floor((F.col("_cell_lat") - F.lit(spec.lat0)) / F.lit(spec.dlat)),
        "_cell_cb": F.floor((F.col("_cell_lon") - F.lit(spec.lon0)) / F.lit(spec.dlon)),
    })
    r0, r1 = _axis_range(F.col("_cell_lat"), F.col("_cell_rb"), spec.lat0, spec.dlat, spec.rows, closed)
    c0, c1 = _axis_range(F.col("_cell_lon"), F.col("_cell_cb"), spec.lon0, spec.dlon, spec.cols, closed)
    return staged.withColumns({"_cell_r0": r0, "_cell_r1": r1, "_cell_c0": c0, "_cell_c1": c1})


def _range_ids(spec: GridSpec) -> Column:
    """Ids of the (up to four) cells in the staged ranges; NULL entries are placeholders."""
    r0, r1, c0, c1 = (F.col(c) for c in ("_cell_r0", "_cell_r1", "_cell_c0", "_cell_c1"))
    cols = F.lit(spec.cols)
    return F.array(
        r0 * cols + c0,
        F.when(c1 != c0, r0 * cols + c1),
        F.when(r1 != r0, r1 * cols + c0),
        F.when((r1 != r0) & (c1 != c0), r1 * cols + c1),
    )


def _drop_staging(df: DataFrame) -> DataFrame:
    return df.drop("_cell_lat", "_cell_lon", *_TMP)


def assign_cells(points: DataFrame, spec: GridSpec, lat: str | Column = "Latitude", lon: str | Column = "Longitude",
                 edges: str = "closed", out: str = "cell_id", keep_unassigned: bool = False) -> DataFrame:
    """One row per (point, containing cell), with the cell id in ``out``.

    Equivalent to an inner range join of the points with the grid's cell
    table, closed on all sides by default; points outside give no row (or,
    with ``keep_unassigned``, one row with a NULL id, plus a ``_slot`` column
    that is 0 on exactly one row per point). Half-open assignment
    needs no explode: it is one column and a filter.
    """
    staged = with_cell_range(points, spec, lat, lon, edges)
    if edges == "half_open":
        cell = F.col("_cell_r0") * F.lit(spec.cols) + F.col("_cell_c0")
        out_df = _drop_staging(staged.withColumn(out, cell))
        return out_df if keep_unassigned else out_df.where(F.col(out).isNotNull())
    ids = _range_ids(spec)
    if keep_unassigned:
        # The first slot is NULL only for a point in no cell; keep it, drop other placeholders.
        # ``_slot`` (0 for exactly one row per point) lets callers count points after the explode.
        exploded = staged.select("*", F.posexplode(ids).alias("_slot", out))
        exploded = exploded.where((F.col("_slot") == 0) | F.col(out).isNotNull())
    else:
        exploded = staged.withColumn(out, F.explode(ids)).where(F.col(out).isNotNull())
    return _drop_staging(exploded)


def attach_cell_bounds(stats: DataFrame, spec: GridSpec, cell_id: str = "cell_id") -> DataFrame:
    """Add the bounds of each row's cell, computed from its id (no join)."""
    return stats.withColumns(spec.bounds_columns(cell_id))


def join_within(polygons: DataFrame, boxes: DataFrame, spec: GridSpec,
                ring: str = "coordinates", tolerance: float = 0.0) -> DataFrame:
    """Pair each polygon with every box that contains it.

    ``boxes`` are cells of ``spec`` with ``cell_id`` and the four bounds. A
    polygon lies within a box when its envelope's smallest and largest
    longitude and latitude all fall inside the box's closed bounds (widened
    by ``tolerance``). A containing box must contain the envelope's south-west
    corner, so the polygons are bucketed by the grid cells that can hold that
    corner and equi-joined on the cell id before the exact test: no nested
    loop, and the box side is bounded by the grid size.
    """
    lons = F.transform(F.col(ring), lambda p: p[0])
    lats = F.transform(F.col(ring), lambda p: p[1])
    env = polygons.withColumns({
        "_env_w": F.array_min(lons), "_env_e": F.array_max(lons),
        "_env_s": F.array_min(lats), "_env_n": F.array_max(lats),
    })
    if tolerance:
        # With room to spare, a box may hold the corner from any cell that close to it.
        near = lambda x, origin, step, n: F.sequence(
            F.greatest(F.lit(0), F.least(F.lit(n), F.floor((x - tolerance - origin) / step) - 1)),
            F.least(F.lit(n), F.greatest(F.lit(0), F.floor((x + tolerance - origin) / step) + 1)))
        env = env.withColumn("_row", F.explode(near(F.col("_env_s"), spec.lat0, spec.dlat, spec.rows - 1)))
        env = env.withColumn("_col", F.explode(near(F.col("_env_w"), spec.lon0, spec.dlon, spec.cols - 1)))
        env = env.withColumn("_bucket", F.col("_row") * spec.cols + F.col("_col")).drop("_row", "_col")
    else:
        env = assign_cells(env, spec, "_env_s", "_env_w", "closed", out="_bucket")
    b = boxes.withColumnRenamed("cell_id", "_bucket")
    t = F.lit(tolerance)
    within = (
        (F.col("min_lon") - t <= F.col("_env_w")) & (F.col("_env_e") <= F.col("max_lon") + t)
        & (F.col("min_lat") - t <= F.col("_env_s")) & (F.col("_env_n") <= F.col("max_lat") + t)
    )
    joined = env.join(per_cell(b, spec), on="_bucket", how="inner").where(within)
    return joined.withColumnRenamed("_bucket", "cell_id").drop("_env_w", "_env_e", "_env_s", "_env_n")
