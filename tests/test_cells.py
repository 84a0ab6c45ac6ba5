"""Complaint-table jobs against their reference SQL, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from blotter.plans import cells, cells_sql
from conftest import assert_same, duck

CASES = [
    ("clean_complaints", cells.clean_complaints, cells_sql.CLEAN_COMPLAINTS_SQL),
    ("clean_complaints_corrected", cells.clean_complaints_corrected, cells_sql.CLEAN_COMPLAINTS_CORRECTED_SQL),
    ("clean_light", cells.clean_light, cells_sql.CLEAN_LIGHT_SQL),
    ("index_complaints_to_cells", cells.index_complaints_to_cells, cells_sql.INDEX_COMPLAINTS_TO_CELLS_SQL),
    ("index_complaints_half_open", cells.index_complaints_half_open, cells_sql.INDEX_COMPLAINTS_HALF_OPEN_SQL),
    ("cell_sex_map", cells.cell_sex_map, cells_sql.CELL_SEX_MAP_SQL),
    ("cell_sex_map_corrected", cells.cell_sex_map_corrected, cells_sql.CELL_SEX_MAP_CORRECTED_SQL),
    ("cell_age_profile", cells.cell_age_profile, cells_sql.CELL_AGE_PROFILE_SQL),
    ("cell_race_profile", cells.cell_race_profile, cells_sql.CELL_RACE_PROFILE_SQL),
    ("cell_yearly_counts", cells.cell_yearly_counts, cells_sql.CELL_YEARLY_COUNTS_SQL),
    ("precinct_cell_overlap", cells.precinct_cell_overlap, cells_sql.PRECINCT_CELL_OVERLAP_SQL),
    ("dominant_age_band", cells.dominant_age_band, cells_sql.DOMINANT_AGE_BAND_SQL),
    ("dominant_race", cells.dominant_race, cells_sql.DOMINANT_RACE_SQL),
    ("cell_profile_summary", cells.cell_profile_summary, cells_sql.CELL_PROFILE_SUMMARY_SQL),
    ("grid_whole_cells", cells.grid_whole_cells, cells_sql.GRID_WHOLE_CELLS_SQL),
    ("grid_true_quarter_mile", cells.grid_true_quarter_mile, cells_sql.GRID_TRUE_QUARTER_MILE_SQL),
    ("grid_covering_cells", cells.grid_covering_cells, cells_sql.GRID_COVERING_CELLS_SQL),
    ("sex_class_layer", cells.sex_class_layer, cells_sql.SEX_CLASS_LAYER_SQL),
    ("age_class_layer", cells.age_class_layer, cells_sql.AGE_CLASS_LAYER_SQL),
    ("race_class_layer", cells.race_class_layer, cells_sql.RACE_CLASS_LAYER_SQL),
    ("join_within_grid", cells.join_within_grid, cells_sql.JOIN_WITHIN_GRID_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert assert_same(job(spark, sf001), duck(sf001), sql) > 0


@pytest.mark.parametrize("name,job,sql", CASES[:11], ids=[c[0] for c in CASES[:11]])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)
