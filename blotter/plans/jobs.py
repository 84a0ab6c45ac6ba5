"""Batch jobs: each builds its DataFrame and writes it the way its consumers read it.

Reports that hold several sub-reports are written partitioned by the
sub-report, so every sub-report lands in its own folder from a single pass.
Series go out as header CSV for charting tools, cell tables sorted by cell
id, map layers as newline-delimited GeoJSON features, and everything else as
Parquet.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.layers import layer_features
from blotter.plans import areas, cells, reports, routes
from blotter.sources.csv import sink_csv
from blotter.sources.geojson import sink_features

Builder = Callable[[SparkSession, str], DataFrame]
Writer = Callable[[DataFrame, str, str], None]


def write_parquet(df: DataFrame, path: str, mode: str) -> None:
    df.write.mode(mode).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str) -> None:
    sink_csv(df, path, header=True, mode=mode)


def write_json(df: DataFrame, path: str, mode: str) -> None:
    """One JSON object per row, NULL fields included."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)


def write_sorted_by_cell(df: DataFrame, path: str, mode: str) -> None:
    """Cell tables, globally ordered by cell id (range-partitioned, then sorted)."""
    df.orderBy("cell_id").write.mode(mode).parquet(path)


def write_partitioned(*cols: str) -> Writer:
    """One output folder per value of ``cols`` (e.g. one per report and column)."""
    def write(df: DataFrame, path: str, mode: str) -> None:
        df.write.mode(mode).partitionBy(*cols).parquet(path)
    return write


def write_outliers(df: DataFrame, path: str, mode: str) -> None:
    """One report per coordinate: ``coordinate=Latitude`` and ``coordinate=Longitude``."""
    long = df.select(F.explode(F.array(
        F.struct(F.lit("Latitude").alias("coordinate"), F.col("lat_outliers").alias("n")),
        F.struct(F.lit("Longitude").alias("coordinate"), F.col("lon_outliers").alias("n")),
    )).alias("r")).select("r.*")
    long.write.mode(mode).partitionBy("coordinate").parquet(path)


def write_geojson_features(df: DataFrame, path: str, mode: str) -> None:
    sink_features(df, path, mode=mode)


def write_layer(df: DataFrame, path: str, mode: str) -> None:
    """A class layer as GeoJSON features with an integer ``COLOUR`` property."""
    sink_features(layer_features(df), path, mode=mode)


@dataclass(frozen=True)
class Job:
    build: Builder
    write: Writer
    mode: str = "errorifexists"


JOBS: dict[str, Job] = {
    "invalid_dates_by_id": Job(reports.invalid_dates_by_id, write_partitioned("date_column")),
    "invalid_date_total": Job(reports.invalid_date_total, write_parquet),
    "offense_label_conflicts": Job(reports.offense_label_conflicts, write_parquet),
    "class_label_conflicts": Job(reports.class_label_conflicts, write_parquet),
    "column_domains": Job(reports.column_domains, write_partitioned("column_name")),
    "suspect_null_counts": Job(reports.suspect_null_counts, write_partitioned("column_name")),
    "suspect_value_counts": Job(reports.suspect_value_counts, write_partitioned("column_name")),
    "coordinate_outliers": Job(reports.coordinate_outliers, write_outliers),
    "audit_complaints": Job(reports.audit_complaints, write_partitioned("report", "column_name")),
    "yearly_by_offense": Job(reports.yearly_by_offense, write_csv, mode="overwrite"),
    "yearly_by_victim_age": Job(reports.yearly_by_victim_age, write_csv),
    "yearly_by_victim_race": Job(reports.yearly_by_victim_race, write_csv),
    "yearly_by_victim_sex": Job(reports.yearly_by_victim_sex, write_csv),
    "yearly_totals": Job(reports.yearly_totals, write_csv),
    "yearly_offense_matrix": Job(reports.yearly_offense_matrix, write_csv),
    "yearly_sex_matrix": Job(reports.yearly_sex_matrix, write_csv),
    "clean_complaints": Job(cells.clean_complaints, write_parquet),
    "clean_complaints_corrected": Job(cells.clean_complaints_corrected, write_parquet),
    "clean_light": Job(cells.clean_light, write_parquet),
    "index_complaints_to_cells": Job(cells.index_complaints_to_cells, write_parquet),
    "index_complaints_half_open": Job(cells.index_complaints_half_open, write_parquet),
    "cell_sex_map": Job(cells.cell_sex_map, write_sorted_by_cell),
    "cell_sex_map_corrected": Job(cells.cell_sex_map_corrected, write_sorted_by_cell),
    "cell_age_profile": Job(cells.cell_age_profile, write_parquet),
    "cell_yearly_counts": Job(cells.cell_yearly_counts, write_parquet),
    "precinct_cell_overlap": Job(cells.precinct_cell_overlap, write_parquet),
    "cell_race_profile": Job(cells.cell_race_profile, write_parquet),
    "cell_profile_summary": Job(cells.cell_profile_summary, write_sorted_by_cell),
    "grid_whole_cells": Job(cells.grid_whole_cells, write_parquet),
    "grid_covering_cells": Job(cells.grid_covering_cells, write_parquet),
    "grid_true_quarter_mile": Job(cells.grid_true_quarter_mile, write_parquet),
    "export_grid_geojson": Job(cells.export_grid_geojson, write_geojson_features),
    "sex_class_layer": Job(cells.sex_class_layer, write_layer),
    "age_class_layer": Job(cells.age_class_layer, write_layer),
    "race_class_layer": Job(cells.race_class_layer, write_layer),
    "join_within_grid": Job(cells.join_within_grid, write_parquet),
    "quarantine_complaints": Job(cells.quarantine_complaints, write_partitioned("reason")),
    "near_repeat_profile": Job(cells.near_repeat_profile, write_parquet),
    "precinct_surges": Job(reports.precinct_surges, write_parquet),
    "label_code_book": Job(reports.label_code_book, write_csv),
    "complaint_hotspots": Job(cells.complaint_hotspots, write_sorted_by_cell),
    "cell_danger_forecast": Job(cells.cell_danger_forecast, write_sorted_by_cell),
    "scan_area_features": Job(areas.scan_area_features, write_parquet),
    "route_area_complaints": Job(areas.route_area_complaints, write_parquet),
    "area_complaint_profile": Job(areas.area_complaint_profile, write_parquet),
    "route_report": Job(routes.route_report, write_parquet),
    "route_danger_ranking": Job(routes.route_danger_ranking, write_parquet),
    "route_responses": Job(routes.route_responses, write_json),
    "route_length_exposure": Job(routes.route_length_exposure, write_parquet),
}


def run_job(spark: SparkSession, name: str, tables_dir: str, out_dir: str, mode: str | None = None) -> str:
    """Build job ``name`` over ``tables_dir`` and write it to ``out_dir/name``, in the job's own write mode unless one is given."""
    job = JOBS[name]
    path = os.path.join(out_dir, name)
    job.write(job.build(spark, tables_dir), path, mode or job.mode)
    return path
