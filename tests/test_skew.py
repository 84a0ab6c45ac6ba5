"""Hot keys: one id, one cell and one offense code each holding a third of the rows."""

from __future__ import annotations

import duckdb

from blotter import presets, schema
from blotter.operators import cleaning, grid, profiles, spatial
from blotter.plans import cells_sql
from conftest import rows_of_spark, rows_of_sql


def _rows():
    # Made-up complaint rows: a repeated id, a busy spot and a dominant offense code.
    out = []
    for i in range(3000):
        hot_id = i % 3 == 0
        hot_spot = i % 3 == 1
        out.append({
            "CMPLNT_NUM": "HOT" if hot_id else str(i),
            "CMPLNT_FR_DT": "03/04/2021",
            "RPT_DT": "03/05/2021",
            "KY_CD": 341 if i % 3 != 2 else 100 + i % 7,
            "OFNS_DESC": ("PETIT LARCENY" if i % 2 else "PETIT LARCENY ") if i % 3 != 2 else f"L{i % 7}{'A' if i % 2 else 'B'}",
            "SUSP_AGE_GROUP": "25-44",
            "Latitude": 40.75 if hot_spot else 40.6 + (i % 97) * 0.002,
            "Longitude": -73.99 if hot_spot else -74.1 + (i % 89) * 0.003,
            "VIC_SEX": "F" if i % 5 else "M",
        })
    return out


def test_hot_keys_give_exact_cell_map(spark):
    rows = _rows()
    raw = spark.createDataFrame([tuple(r.get(c) for c in presets.RAW_COLUMNS) for r in rows], schema.COMPLAINTS)
    spec = grid.preset_grid()
    got = profiles.cell_sex_map(spatial.assign_cells(cleaning.clean_complaints(raw), spec), spec)
    con = duckdb.connect()
    frame = raw.toPandas()
    con.register("complaints", frame)
    want = rows_of_sql(con, cells_sql.CELL_SEX_MAP_SQL, [f'"{c}"' for c in got.columns])
    assert rows_of_spark(got) == want
    assert len(want) > 1
