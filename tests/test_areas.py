"""Counts inside rectangles and polygons: reference SQL over the tables, brute force over made-up shapes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from blotter.operators import areas as operator
from blotter.operators.areas import count_in_polygons, count_in_rectangles
from blotter.operators.grid import GridSpec
from blotter.plans import areas, areas_sql
from blotter.session import configured
from conftest import assert_same, duck

SPEC = GridSpec(lat0=0.0, lon0=0.0, dlat=0.25, dlon=0.5, rows=12, cols=8)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (areas.route_area_complaints, areas_sql.ROUTE_AREA_COMPLAINTS_SQL),
    (areas.area_complaint_profile, areas_sql.AREA_COMPLAINT_PROFILE_SQL),
], ids=["rectangles", "polygons"])
def test_matches_reference_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    df = job(spark, tables_dir)
    assert assert_same(df, duck(tables_dir), sql) > 0
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.fixture(scope="module")
def points(spark):
    # Made-up points: on grid lines and corners, off the grid, a third of them at one place, some without a position.
    rng = random.Random(3)
    quarter = lambda top: rng.randrange(-4, top * 4 + 5) / 4
    spots = [(quarter(3), quarter(4)) for _ in range(200)] + [(rng.uniform(-1, 4), rng.uniform(-1, 5)) for _ in range(200)]
    spots += [(1.5, 2.0)] * 200 + [(None, 1.0), (1.0, None)]
    rows = [(lat, lon, rng.choice(["M", "F", None])) for lat, lon in spots]
    return rows, spark.createDataFrame(rows, "Latitude double, Longitude double, VIC_SEX string").repartition(3)


def measures():
    return {"n": F.lit(True), "male": F.col("VIC_SEX") == "M"}


def test_rectangles_equal_a_plain_range_join(spark, points):
    rng = random.Random(4)
    rows, df = points
    value = lambda: rng.choice([rng.uniform(-2, 6), rng.randrange(-4, 20) / 4])
    boxes = []
    for _ in range(60):
        (s, n), (w, e) = sorted((value(), value())), sorted((value(), value()))
        boxes.append((s, w, n, e))
    boxes += [boxes[0]] * 30                                     # coinciding
    boxes += [(1.5, 2.0, 1.5, 2.0), (1.5, -9.0, 1.5, 9.0), (-9.0, 2.0, 9.0, 2.0)]  # without width or height
    boxes += [(-90.0, -180.0, 90.0, 180.0), (2.0, 0.0, 1.0, 4.0), (0.0, 4.0, 3.0, 0.0)]  # everything; turned over
    boxes += [(None, 0.0, 1.0, 1.0), (0.0, 0.0, 1.0, None)]
    want = {}
    for i, (s, w, n, e) in enumerate(boxes):
        held = None
        if None not in (s, w, n, e):
            held = [x for lat, lon, x in rows if lat is not None and lon is not None and s <= lat <= n and w <= lon <= e]
        want[i] = (None, None) if held is None else (len(held), held.count("M"))
    table = spark.createDataFrame([(i, *b) for i, b in enumerate(boxes)], "i int, south double, west double, north double, east double")
    got = count_in_rectangles(table, df, SPEC, measures())
    assert got.columns == [*table.columns, "n", "male"]
    assert {r["i"]: (r["n"], r["male"]) for r in got.collect()} == want


def most_rows(node) -> int:
    """The largest number of rows that a step of an executed plan put out."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return most_rows(node.executedPlan())
    inner = [node.plan()] if node.nodeName().endswith("QueryStage") else []
    children = node.children()
    rows = node.metrics().get("numOutputRows")
    own = rows.get().value() if rows.isDefined() else 0
    return max([own, *map(most_rows, inner + [children.apply(i) for i in range(children.size())])])


def test_rectangles_are_not_paired_with_their_points(spark):
    # Made-up points and nested rectangles, all inside one cell of the grid.
    spots = spark.range(2000).selectExpr("1.1 + id / 1e5 AS Latitude", "2.1 + id * 7 % 2000 / 1e5 AS Longitude", "'M' AS VIC_SEX")
    boxes = spark.range(500).selectExpr("id", "1.1 - id / 1e5 AS south", "2.1 - id / 1e5 AS west", "1.2D AS north", "2.2D AS east")
    got = count_in_rectangles(boxes, spots, SPEC, measures())
    assert {(r["n"], r["male"]) for r in got.collect()} == {(2000, 2000)}
    assert most_rows(got._jdf.queryExecution().executedPlan()) < 10 * (2000 + 500)


def test_busy_strips_are_counted_in_parts(spark, points, monkeypatch):
    monkeypatch.setattr(operator, "STRIP_POINTS", 20)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        test_rectangles_equal_a_plain_range_join(spark, points)


def ring_holds(ring, lat, lon):
    odd = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > lat) != (y2 > lat) and lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1):
            odd = not odd
    return odd


def test_polygons_equal_ray_casting(spark, points):
    rows, df = points
    rng = random.Random(5)
    box = lambda w, s, e, n: [[w, s], [e, s], [e, n], [w, n], [w, s]]
    star = lambda: (lambda p: [*p, p[0]])([[rng.uniform(-1, 5), rng.uniform(-1, 4)] for _ in range(7)])
    shapes = [
        [[box(0.0, 0.0, 4.0, 3.0)]],                             # the whole grid, edges on its lines
        [[box(-3.0, -3.0, 9.0, 9.0), box(1.0, 1.0, 3.0, 2.0)]],  # beyond the grid, with a hole around the busy place
        [[box(0.0, 0.0, 1.0, 1.0)], [box(0.5, 0.5, 2.0, 2.0)]],  # overlapping parts
        [[box(1.0, 0.25, 3.5, 2.75), box(1.25, 0.5, 2.0, 1.0), box(2.25, 1.0, 3.0, 2.5)]],
        [[box(-9.0, 1.0, 9.0, 1.1)]],                            # a strip thinner than a cell
        None,
        [],
        *[[[star()]] for _ in range(12)],                        # outlines that cross themselves
    ]
    want = {}
    for i, shape in enumerate(shapes):
        held = [sex for lat, lon, sex in rows if lat is not None and lon is not None and any(
            ring_holds(p[0], lat, lon) and not any(ring_holds(h, lat, lon) for h in p[1:]) for p in shape or [])]
        want[i] = (None, None) if shape is None else (len(held), held.count("M"))
    table = spark.createDataFrame(list(enumerate(shapes)), "feature_id int, polygons array<array<array<array<double>>>>")
    got = count_in_polygons(table, df, SPEC, measures())
    assert {r["feature_id"]: (r["n"], r["male"]) for r in got.collect()} == want


def test_no_points_and_no_areas(spark, points):
    none = points[1].limit(0)
    box = spark.createDataFrame([(0.0, 0.0, 1.0, 1.0)], "south double, west double, north double, east double")
    assert count_in_rectangles(box, none, SPEC, measures()).select("n", "male").collect() == [(0, 0)]
    assert count_in_rectangles(box.limit(0), points[1], SPEC, measures()).collect() == []
