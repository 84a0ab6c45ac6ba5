"""Counts of points inside arbitrary areas: overlapping rectangles and polygons.

A range join between points and areas is planned as a nested loop. Here both
sides meet in the zones of a regular grid instead, and only the zones that an
area's outline crosses need an exact look:

* Points are summed per distinct position first, so a busy address is one row.
* The zones wholly inside an area take their sums from a small table whose size
  the grid bounds: prefix sums over the grid for rectangles, a list of covered
  zones for polygons.
* Around them, rectangles look up their points by rank in the grid's rows and
  columns under their edges, so that no point is paired with a rectangle. For
  polygons, each point of an outline zone is tested against the areas whose
  outline crosses it.

The grid is widened by one row and column on every side that reach to
infinity, so it takes points and areas anywhere. A coordinate's zone never
decreases as the coordinate grows; that alone makes the zones strictly between
an area's edges safe to count without a test.

``measures`` names the counts and, for each, the condition on a point that it
counts: ``{"total_count": F.lit(True), "male": F.col("VIC_SEX") == "M"}``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.grid import GridSpec, per_cell
from blotter.session import checkpointed

# Widens the stretch of a zone row that a polygon edge is taken to cross, far above rounding errors.
_MARGIN = 1e-9

#: Points of a strip that a task holds and ranks at a time.
STRIP_POINTS = 1 << 20


def _zone_row(lat: Column, spec: GridSpec) -> Column:
    return _clamped(lat, spec.lat0, spec.dlat, spec.rows)


def _zone_col(lon: Column, spec: GridSpec) -> Column:
    return _clamped(lon, spec.lon0, spec.dlon, spec.cols)


def _clamped(x: Column, origin: float, step: float, n: int) -> Column:
    """0 before the grid, 1 to ``n`` inside, ``n + 1`` after it."""
    return F.greatest(F.lit(-1), F.least(F.lit(n), F.floor((x - F.lit(origin)) / F.lit(step)))) + 1


def _zone(row: Column, col: Column, spec: GridSpec) -> Column:
    return row * F.lit(spec.cols + 2) + col


def _positions(points: DataFrame, spec: GridSpec, measures: Mapping[str, Column], lat: str, lon: str) -> DataFrame:
    """The measures of each distinct position, with its zone, saved since it is read twice."""
    placed = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    counts = placed.groupBy(F.col(lat).alias("_lat"), F.col(lon).alias("_lon")).agg(
        *[F.count(F.when(held, 1)).alias(name) for name, held in measures.items()])
    row, col = _zone_row(F.col("_lat"), spec), _zone_col(F.col("_lon"), spec)
    return checkpointed(counts.withColumns({"_zone": _zone(row, col, spec), "_row": row}))


def _sums(names) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _prefix_sums(positions: DataFrame, spec: GridSpec, names: list[str]) -> DataFrame:
    """For every zone, the sums over all zones that are neither north nor east of it."""
    width = spec.cols + 2
    zones = positions.sparkSession.range((spec.rows + 2) * width).withColumnRenamed("id", "_zone")
    found = zones.join(positions.groupBy("_zone").agg(*_sums(names)), "_zone", "left")
    found = found.withColumns({"_r": F.floor(F.col("_zone") / width), "_c": F.col("_zone") % width})
    along = Window.partitionBy("_r").orderBy("_c")
    up = Window.partitionBy("_c").orderBy("_r")
    for order in (along, up):
        found = found.withColumns({n: F.coalesce(F.sum(n).over(order), F.lit(0)) for n in names})
    return found.select("_zone", *names)


def sums_in_ranges(x: np.ndarray, y: np.ndarray, values: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """For each row ``x_from, x_to, y_from, y_to`` of ``ranges``, the sums of ``values`` over the points in both closed ranges.

    The points are put in order of ``x`` and parted by one binary digit of their rank in ``y`` after the other.
    A range of ``x`` stays a range in each part, so running sums give the points of smaller rank than a bound.
    """
    n, order = len(x), np.argsort(x)
    x, y, values = x[order], y[order], values[order]
    by_y = np.argsort(y)
    rank = np.empty(n, np.int64)
    rank[by_y] = np.arange(n)
    x_from, x_to, y_from, y_to = ranges.T
    first, last = np.tile(np.searchsorted(x, x_from, "left"), 2), np.tile(np.searchsorted(x, x_to, "right"), 2)
    bound = np.concatenate([np.searchsorted(y[by_y], y_from, "left"), np.searchsorted(y[by_y], y_to, "right")])
    sums = np.zeros((len(bound), values.shape[1]), np.int64)
    for digit in reversed(range(n.bit_length())):
        upper = (rank >> digit & 1).astype(bool)
        uppers = np.concatenate([[0], np.cumsum(upper)])
        lower_sums = np.zeros((n + 1, values.shape[1]), np.int64)
        np.cumsum(np.where(upper[:, None], 0, values), axis=0, out=lower_sums[1:])
        above = (bound >> digit & 1).astype(bool)
        sums[above] += lower_sums[last[above]] - lower_sums[first[above]]
        first, last = (np.where(above, n - uppers[-1] + uppers[i], i - uppers[i]) for i in (first, last))
        order = np.concatenate([np.flatnonzero(~upper), np.flatnonzero(upper)])
        rank, values = rank[order], values[order]
    below_from, below_to = np.split(sums, 2)
    return below_to - below_from


def _strips(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Rows sorted by ``_strip`` in tables of one strip each; one ends with the batch that brings it to ``limit`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        strip = np.asarray(batch.column("_strip"))
        borders = [0, *(np.flatnonzero(np.diff(strip)) + 1), len(strip)]
        for start, stop in zip(borders[:-1], borders[1:], strict=True):
            if start == stop:
                continue
            if held and (held[0]["_strip"][0].as_py() != strip[start] or sum(map(len, held)) >= limit):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def _sums_by_box(strips: DataFrame, names: list[str]) -> DataFrame:
    """The sums of the points in each box, for rows of ``_strip`` that hold either; a box and its strips have several rows."""
    limit = STRIP_POINTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strip, boxes = None, None
        for rows in _strips(batches, limit):
            if rows["_strip"][0].as_py() != strip:
                strip, boxes = rows["_strip"][0].as_py(), rows.slice(0, 0)
            # The boxes of a strip come before its points.
            n_boxes = len(rows) - rows["_box"].null_count
            boxes, points = pa.concat_tables([boxes, rows.slice(0, n_boxes)]), rows.slice(n_boxes)
            if len(boxes) and len(points):
                ranges = np.column_stack([boxes[c] for c in ("_x", "_x_to", "_y", "_y_to")])
                values = np.column_stack([points[name] for name in names])
                sums = sums_in_ranges(np.asarray(points["_x"]), np.asarray(points["_y"]), values, ranges)
                found = sums.any(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.asarray(boxes["_box"])[found]), *map(pa.array, sums[found].T)], names=["_box", *names])

    dealt = strips.repartition("_strip").sortWithinPartitions("_strip", F.col("_box").isNull())
    return dealt.mapInArrow(run, ", ".join(f"`{name}` long" for name in ["_box", *names]))


def count_in_rectangles(areas: DataFrame, points: DataFrame, spec: GridSpec, measures: Mapping[str, Column],
                        edges: tuple[str, str, str, str] = ("south", "west", "north", "east"),
                        lat: str = "Latitude", lon: str = "Longitude") -> DataFrame:
    """``areas`` with the points inside each closed rectangle, one column per measure.

    Rectangles may overlap, coincide or have no width. Without points inside, or
    with south above north or west beyond east, the counts are 0; with a NULL
    edge they are NULL. Equal rectangles are counted once.

    The points in the grid's rows and columns under the four edges are ranked once for
    all rectangles there, so the work grows with points plus rectangles, however many overlap.
    """
    s, w, n, e = edges
    names = list(measures)
    positions = _positions(points, spec, measures, lat, lon)
    framed = areas.select(*edges).where((F.col(s) <= F.col(n)) & (F.col(w) <= F.col(e))).distinct().withColumns({
        "_box": F.monotonically_increasing_id(),
        "_r0": _zone_row(F.col(s), spec), "_r1": _zone_row(F.col(n), spec),
        "_c0": _zone_col(F.col(w), spec), "_c1": _zone_col(F.col(e), spec),
    })
    framed = checkpointed(framed)
    r0, r1, c0, c1 = (F.col(c) for c in ("_r0", "_r1", "_c0", "_c1"))

    corner = lambda sign, row, col: F.struct(F.lit(sign).alias("_sign"), _zone(row, col, spec).alias("_zone"))
    corners = framed.where((r1 - r0 > 1) & (c1 - c0 > 1)).select("_box", F.inline(F.array(
        corner(1, r1 - 1, c1 - 1), corner(-1, r0, c1 - 1), corner(-1, r1 - 1, c0), corner(1, r0, c0))))
    inner = corners.join(per_cell(_prefix_sums(positions, spec, names), spec), "_zone").select(
        "_box", *[(F.col("_sign") * F.col(name)).alias(name) for name in names])

    # A strip is a row of the grid, with its points by longitude and latitude, or a column, with its points by row and longitude.
    column = lambda col: F.lit(spec.rows + 2) + col
    strip = lambda number, **at: F.struct(number.alias("_strip"), *[v.cast("double").alias(k) for k, v in at.items()])
    placed = positions.select(*names, F.inline(F.array(
        strip(F.col("_row"), _x=F.col("_lon"), _y=F.col("_lat")),
        strip(column(_zone_col(F.col("_lon"), spec)), _x=F.col("_row"), _y=F.col("_lon")))))
    in_row = lambda row: strip(row, _x=F.col(w), _x_to=F.col(e), _y=F.col(s), _y_to=F.col(n))
    in_column = lambda col: strip(column(col), _x=r0 + 1, _x_to=r1 - 1, _y=F.col(w), _y_to=F.col(e))
    outline = framed.select("_box", F.inline(F.array_distinct(F.concat(
        F.array(in_row(r0), in_row(r1)), F.when(r1 - r0 > 1, F.array(in_column(c0), in_column(c1))).otherwise(F.array())))))
    border = _sums_by_box(outline.unionByName(placed, allowMissingColumns=True), names)

    counts = inner.unionByName(border).groupBy("_box").agg(*_sums(names)).join(framed, "_box").select(*edges, *names)
    known = F.col(s).isNotNull() & F.col(w).isNotNull() & F.col(n).isNotNull() & F.col(e).isNotNull()
    return areas.join(counts, list(edges), "left").select(
        *areas.columns, *[F.when(known, F.coalesce(F.col(name), F.lit(0))).alias(name) for name in names])


def _edge_rows(areas: DataFrame, key: str, polygons: str, spec: GridSpec) -> DataFrame:
    """One row per polygon edge and zone row that it reaches, with the stretch of zone columns it may cross there."""
    rings = areas.select(key, F.posexplode(polygons).alias("_poly", "_rings"))
    rings = rings.select(key, "_poly", F.posexplode("_rings").alias("_ring", "_at"))
    ends = F.arrays_zip(F.expr("slice(_at, 1, size(_at) - 1)").alias("a"), F.expr("slice(_at, 2, size(_at))").alias("b"))
    edges = rings.where(F.size("_at") > 1).select(key, "_poly", "_ring", F.explode(ends).alias("_e"))
    edges = edges.select(key, "_poly", "_ring", *[
        F.col("_e")[end][i].alias(name) for name, end, i in (("x1", "a", 0), ("y1", "a", 1), ("x2", "b", 0), ("y2", "b", 1))])
    x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
    low, high = F.least(y1, y2), F.greatest(y1, y2)
    reached = edges.select("*", F.explode(F.sequence(_zone_row(low, spec), _zone_row(high, spec))).alias("_row"))
    row = F.col("_row")
    bottom = F.when(row == 0, low).otherwise(F.greatest(low, spec.lat_edge(row - 1)))
    top = F.when(row == spec.rows + 1, high).otherwise(F.least(high, spec.lat_edge(row)))
    at = lambda y: F.when(y1 == y2, x1).otherwise(x1 + F.try_divide((y - y1) * (x2 - x1), y2 - y1))
    from_x = F.when(y1 == y2, F.least(x1, x2)).otherwise(F.least(at(bottom), at(top)))
    to_x = F.when(y1 == y2, F.greatest(x1, x2)).otherwise(F.greatest(at(bottom), at(top)))
    return reached.withColumns({"_c0": _zone_col(from_x - _MARGIN, spec), "_c1": _zone_col(to_x + _MARGIN, spec)})


def _outline_zones(edges: DataFrame, key: str, spec: GridSpec) -> DataFrame:
    """The zones where a point needs an exact test: those that an edge crosses, and the endless ones around the grid."""
    crossed = edges.select(key, "_row", F.explode(F.sequence("_c0", "_c1")).alias("_col"))
    frame = edges.groupBy(key).agg(F.min("_row").alias("r0"), F.max("_row").alias("r1"),
                                   F.min("_c0").alias("c0"), F.max("_c1").alias("c1"))
    frame = frame.select(key, "c0", "c1", F.explode(F.sequence("r0", "r1")).alias("_row"))
    ends = F.filter(F.array_distinct(F.array("c0", "c1")), lambda c: c.isin(0, spec.cols + 1))
    endless = F.when(F.col("_row").isin(0, spec.rows + 1), F.sequence("c0", "c1")).otherwise(ends)
    around = frame.select(key, "_row", F.explode(endless).alias("_col"))
    return crossed.unionByName(around).distinct()


def _covered_zones(edges: DataFrame, key: str, spec: GridSpec) -> DataFrame:
    """The zones whose centre lies inside an area, found row by row from where the outline crosses the row's middle."""
    x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
    middle = (spec.lat_edge(F.col("_row") - 1) + spec.lat_edge(F.col("_row"))) / 2
    crossings = edges.where(F.col("_row").between(1, spec.rows)).withColumn("_y", middle)
    crossings = crossings.where((y1 > F.col("_y")) != (y2 > F.col("_y"))).withColumn(
        "_x", x1 + F.try_divide((F.col("_y") - y1) * (x2 - x1), y2 - y1))
    order = Window.partitionBy(key, "_poly", "_ring", "_row").orderBy("_x")
    spans = crossings.select(key, "_poly", "_ring", "_row", "_x", F.lead("_x").over(order).alias("_to"),
                             F.row_number().over(order).alias("_k")).where((F.col("_k") % 2 == 1) & F.col("_to").isNotNull())
    centre = lambda x: (x - F.lit(spec.lon0)) / F.lit(spec.dlon) + 0.5
    first = F.greatest(F.lit(1), F.ceil(centre(F.col("_x"))))
    last = F.least(F.lit(spec.cols), F.floor(centre(F.col("_to"))))
    inside = spans.withColumns({"_c0": first, "_c1": last}).where("_c0 <= _c1")
    cells = inside.select(key, "_poly", "_ring", "_row", F.explode(F.sequence("_c0", "_c1")).alias("_col"))
    whole = cells.groupBy(key, "_poly", "_row", "_col").agg(F.min("_ring").alias("_least"), F.max("_ring").alias("_most"))
    return whole.where("_least = 0 and _most = 0").select(key, "_row", "_col").distinct()


def _row_outlines(edges: DataFrame, key: str) -> DataFrame:
    """Per area and zone row, its polygons as the edges of each ring that reach the row."""
    edge = F.struct("x1", "y1", "x2", "y2")
    rings = edges.where("y1 <> y2").groupBy(key, "_row", "_poly", "_ring").agg(F.collect_list(edge).alias("edges"))
    outer = F.flatten(F.collect_list(F.when(F.col("_ring") == 0, F.col("edges"))))
    holes = F.collect_list(F.when(F.col("_ring") > 0, F.struct("edges")))
    polygons = rings.groupBy(key, "_row", "_poly").agg(F.struct(outer.alias("outer"), holes.alias("holes")).alias("p"))
    return polygons.groupBy(key, "_row").agg(F.collect_list("p").alias("_outlines"))


def _inside(lat: Column, lon: Column) -> Column:
    """Whether a point lies in one of the polygons of ``_outlines``: inside the outer ring and in no hole."""
    def odd(edges: Column) -> Column:
        beyond = lambda e: ((e["y1"] > lat) != (e["y2"] > lat)) & (
            lon < e["x1"] + (lat - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"]))
        return F.size(F.filter(edges, beyond)) % 2 == 1

    return F.exists("_outlines", lambda p: odd(p["outer"]) & ~F.exists(p["holes"], lambda h: odd(h["edges"])))


def count_in_polygons(areas: DataFrame, points: DataFrame, spec: GridSpec, measures: Mapping[str, Column],
                      key: str = "feature_id", polygons: str = "polygons",
                      lat: str = "Latitude", lon: str = "Longitude") -> DataFrame:
    """``areas`` with the points inside each one's polygons, one column per measure.

    ``key`` tells the areas apart. ``polygons`` holds a list of polygons, each a list of closed rings of
    ``[longitude, latitude]``: the outline, then its holes. A point is inside a ring when an odd number of
    the ring's edges cross its latitude to the east of it. A point counts once for an area, also where
    the area's polygons overlap. Without points the counts are 0, without geometry NULL.

    The outline index is built from the areas alone; its size follows the zones that they cover.
    """
    names = list(measures)
    positions = _positions(points, spec, measures, lat, lon)
    edges = checkpointed(_edge_rows(areas, key, polygons, spec))
    outline = checkpointed(_outline_zones(edges, key, spec))
    covered = _covered_zones(edges, key, spec).join(outline, [key, "_row", "_col"], "left_anti")
    zone = _zone(F.col("_row"), F.col("_col"), spec).alias("_zone")

    inner = covered.select(key, zone).join(positions.groupBy("_zone").agg(*_sums(names)), "_zone").select(key, *names)
    tested = outline.select(key, zone).join(positions, "_zone").join(_row_outlines(edges, key), [key, "_row"])
    border = tested.where(_inside(F.col("_lat"), F.col("_lon"))).select(key, *names)

    counts = inner.unionByName(border).groupBy(key).agg(*_sums(names))
    return areas.join(counts, key, "left").select(*areas.columns, *[
        F.when(F.col(polygons).isNotNull(), F.coalesce(F.col(name), F.lit(0))).alias(name) for name in names])
