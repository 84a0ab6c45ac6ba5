"""Stream jobs: batches in any split, a stop and a restart, end equal to the batch jobs."""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest

from blotter import presets, schema
from blotter.operators import cleaning, grid, profiles, routes, spatial, trends
from blotter.streaming import jobs, maps
from conftest import rows_of_spark


def _split(table_path: str, name: str, parts: int, folder: str, reverse: bool = False) -> list[str]:
    """Write the table as ``parts`` files named ``name-i.parquet``; returns their paths in arrival order."""
    table = pq.read_table(table_path)
    size = -(-table.num_rows // parts)
    paths = []
    order = range(parts - 1, -1, -1) if reverse else range(parts)
    for k, i in enumerate(order):
        path = os.path.join(folder, f"{name}-{k}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _hide(paths: list[str]) -> list[str]:
    """Move files out of the watched folder's name pattern until they 'arrive'."""
    hidden = []
    for p in paths:
        h = p + ".pending"
        os.rename(p, h)
        hidden.append(h)
    return hidden


def _arrive(hidden: list[str]) -> None:
    for h in hidden:
        os.rename(h, h[: -len(".pending")])


def test_route_stream_scores_each_request_once(spark, odd):
    src = tempfile.mkdtemp(prefix="stream-src-")
    run = tempfile.mkdtemp(prefix="stream-run-")
    directions = os.path.join(odd, "directions.parquet")
    files = _split(directions, "directions", 3, src, reverse=True)
    # The first file arrives again later, as a retried delivery would.
    table = pq.read_table(files[0])
    pq.write_table(table, os.path.join(src, "directions-again.parquet"))
    later = _hide(files[1:] + [os.path.join(src, "directions-again.parquet")])
    raw = spark.read.schema(schema.COMPLAINTS).parquet(os.path.join(odd, "complaints.parquet"))
    cells = jobs.cell_sex_map_from(raw)
    ckpt, out = os.path.join(run, "ckpt"), os.path.join(run, "out")
    jobs.run_route_report_stream(spark, src, cells, ckpt, out, max_files_per_batch=1)
    _arrive(later)
    jobs.run_route_report_stream(spark, src, cells, ckpt, out, max_files_per_batch=1)
    want = routes.route_report(spark.read.schema(schema.DIRECTIONS).parquet(directions), cells, grid.preset_grid())
    got = jobs.read_route_report(spark, out).select(*want.columns)
    assert rows_of_spark(got) == rows_of_spark(want)


def _batch_tables(raw):
    """The published tables as the batch jobs make them."""
    spec = grid.preset_grid()
    indexed = spatial.assign_cells(cleaning.clean_complaints(raw), spec).cache()
    top = lambda column, codes: profiles.dominant_category(profiles.cell_category_profile(indexed, column, codes), column, codes)
    return {
        "cell_sex_map": profiles.cell_sex_map(indexed, spec),
        "dominant_age_band": top("VIC_AGE_GROUP", presets.AGE_CODES),
        "dominant_race": top("VIC_RACE", presets.RACE_CODES),
        "yearly_by_offense": trends.yearly_by_offense(raw),
    }


def _made_up_complaints(n: int) -> list[tuple]:
    # Made-up records: few ids, so that many repeat in later files, and codes whose labels come and go with them.
    rng = random.Random(n)
    rows = []
    for i in range(n):
        record = {
            "CMPLNT_NUM": rng.choice([None, "HOT", *[str(k) for k in range(n)], *[f"x{i}"] * n]),
            "CMPLNT_FR_DT": rng.choice(["03/04/2021"] * 5 + ["02/30/2021", None]),
            "RPT_DT": rng.choice(["03/05/2021", "01/01/2022", "soon", None]),
            "KY_CD": rng.choice([None, 101, 102, 103, 104]), "OFNS_DESC": rng.choice(["A", "A", "A", "B", "(null)", None]),
            "SUSP_AGE_GROUP": rng.choice(["25-44", "(null)", "-962", None]),
            "Latitude": rng.choice([40.49, 40.6, 40.7, 50.0, None]), "Longitude": rng.choice([-74.27, -74.0, -73.9]),
            "VIC_AGE_GROUP": rng.choice(["<18", "65+", "UNKNOWN", None]), "VIC_RACE": rng.choice(["BLACK", "WHITE", None]),
            "VIC_SEX": rng.choice(["M", "F", "E", None]),
        }
        rows.append(tuple(record.get(c) for c in presets.RAW_COLUMNS))
    return rows


def test_state_of_complaint_ids_is_kept_on_disk(spark, sf0001):
    """The heap of an executor can't hold an entry for every complaint id."""
    run, before = tempfile.mkdtemp(prefix="stream-run-"), spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    maps.run_cell_sex_map_stream(spark, sf0001, os.path.join(run, "ckpt"), os.path.join(run, "out"))
    kinds = {os.path.splitext(f)[1] for _, _, files in os.walk(os.path.join(run, "ckpt", "offsets", "state")) for f in files}
    assert ".changelog" in kinds and ".delta" not in kinds
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
