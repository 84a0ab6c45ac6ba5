"""Physical plans: no nested loops or Cartesian products, pushdown reaches the scan,
and the only Python step is the batch polyline decoder."""

from __future__ import annotations

import pytest

from blotter.plans import cells, reports, routes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    cells.index_complaints_to_cells, cells.cell_sex_map, cells.join_within_grid,
    cells.sex_class_layer, cells.cell_profile_summary, routes.route_point_weights, routes.route_report,
])
def test_no_nested_loop_or_cartesian(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "NestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


def test_grid_assignment_stays_in_generated_code(spark, sf0001):
    plan = _plan(cells.index_complaints_to_cells(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "lambdafunction" not in plan


def test_route_scoring_python_is_only_the_batch_decoder(spark, sf0001):
    plan = _plan(routes.route_report(spark, sf0001))
    assert "MapInPandas" in plan or "PythonMapInArrow" in plan
    assert "BatchEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    df = cells.cell_sex_map(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Longitude), IsNotNull(Latitude)" in text or "GreaterThanOrEqual(Latitude" in text
    series = reports.yearly_by_victim_sex(spark, sf0001)
    scan = series._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<RPT_DT:string,VIC_SEX:string>" in scan
