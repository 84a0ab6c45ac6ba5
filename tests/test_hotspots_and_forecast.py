"""Hotspots against a plain search, forecasts against repeating the last year, groups against union-find."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from blotter.functions.dates import report_year
from blotter.operators.forecast import forecast_cells
from blotter.operators.grid import GridSpec
from blotter.operators.hotspots import find_hotspots
from blotter.plans import cells

SPEC = GridSpec(lat0=0.0, lon0=0.0, dlat=1.0, dlon=1.0, rows=9, cols=7)


def plain_groups(nodes, linked):
    group = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if group[b] < group[a] and linked(a, b):
                    group[a], changed = group[b], True
    return group


def plain_hotspots(counts, spec, least):
    n = spec.n_cells
    at = lambda i: divmod(i, spec.cols)
    touch = lambda i, j: all(abs(x - y) <= 1 for x, y in zip(at(i), at(j)))
    mean = sum(counts.values()) / n
    deviation = math.sqrt(sum(x * x for x in counts.values()) / n - mean * mean)
    hot = {}
    for i in range(n) if deviation else ():
        block = [j for j in range(n) if touch(i, j)]
        w = len(block)
        z = (sum(counts.get(j, 0) for j in block) - mean * w) / (deviation * math.sqrt((n * w - w * w) / (n - 1)))
        if z >= least:
            hot[i] = z
    group = plain_groups(list(hot), touch)
    return {i: (counts.get(i, 0), pytest.approx(z), group[i]) for i, z in hot.items()}


@pytest.mark.parametrize("counts", [
    {0: 40, 6: 30, 62: 25, 31: 2},            # three corners of the grid
    {0: 9, 8: 9, 16: 9, 24: 9, 32: 9, 20: 9},  # a diagonal, and the end of a row beside the start of the next
    {i: 3 for i in range(63)},                # no differences
    {},
])
def test_hotspots_equal_a_plain_search(spark, counts):
    rows = [(i,) for i, n in counts.items() for _ in range(n)]
    got = find_hotspots(spark.createDataFrame(rows, "cell_id long"), SPEC, 1.5)
    assert {r["cell_id"]: (r["n"], r["z"], r["hotspot_id"]) for r in got.collect()} == plain_hotspots(counts, SPEC, 1.5)


@pytest.fixture(scope="module")
def indexed(spark, sf001):
    dated = cells.index_complaints_half_open(spark, sf001).select("cell_id", report_year("RPT_DT").alias("year"))
    return dated.where("year is not null").cache()


def test_forecast_beats_repeating_the_last_year(spark, indexed):
    last = indexed.where("year = 2022").groupBy("cell_id").agg(F.count("*").alias("last"))
    found = forecast_cells(indexed).join(last, "cell_id", "left").fillna(0, "last")
    error = lambda c: F.avg((F.col("actual") - F.col(c)) ** 2)
    ours, repeated, least, n = found.agg(error("predicted"), error("last"), F.min("predicted"), F.count("*")).first()
    assert ours < repeated and least >= 0
    assert n == indexed.select("cell_id").distinct().count()
    assert found.agg(F.sum("actual")).first()[0] == indexed.where("year = 2023").count()


def test_forecast_ignores_the_target_year(spark, indexed):
    before = {r["cell_id"]: r["predicted"] for r in forecast_cells(indexed).collect()}
    more = indexed.unionByName(indexed.where("year = 2023 and cell_id % 3 = 0").crossJoin(spark.range(5)).drop("id"))
    after = {r["cell_id"]: (r["predicted"], r["actual"]) for r in forecast_cells(more.where("year < 2023 or cell_id % 5 > 0")).collect()}
    assert {i: p for i, (p, _) in after.items()} == pytest.approx({i: before[i] for i in after})


def test_forecast_with_little_history(spark):
    table = lambda rows: spark.createDataFrame(rows, "cell_id long, year int")
    assert forecast_cells(table([(1, 2020), (1, 2020)])).collect() == [(1, 2020, 2, 0.0)]
    two = forecast_cells(table([(1, 2020), (1, 2020), (2, 2019), (1, 2019)])).collect()
    assert {r["cell_id"]: r["predicted"] for r in two} == {1: 1.0, 2: 1.0}
    assert forecast_cells(table([])).collect() == []
