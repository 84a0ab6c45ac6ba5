"""Route scoring jobs over the stored route responses and the complaint table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter import presets
from blotter.operators import grid, routes
from blotter.plans import cells
from blotter.sources.tables import read_directions, table_path


def _directions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_directions(spark, table_path(tables_dir, "directions"))


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct request with whether its origin and destination are present."""
    return routes.validate_requests(_directions(spark, tables_dir))


def route_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per step of every stored route, with its encoded polyline."""
    return routes.route_steps(_directions(spark, tables_dir))


def route_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored route's bounding box as four edges."""
    return routes.route_bounds(_directions(spark, tables_dir))


def decode_step_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded point of every well-formed step."""
    return routes.decode_paths(route_steps(spark, tables_dir))


def sample_path_points(spark: SparkSession, tables_dir: str,
                       stride: int = presets.ROUTE_SAMPLE_STRIDE) -> DataFrame:
    """Every ``stride``-th decoded point of each step, where routes are scored."""
    return routes.sample_paths(route_steps(spark, tables_dir), stride)


def route_point_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sampled point with the complaint count of every occupied cell holding it."""
    points = sample_path_points(spark, tables_dir)
    weighted = routes.point_weights(points, cells.cell_sex_map(spark, tables_dir), grid.preset_grid())
    return weighted.select(*routes.STEP_KEY, "point_idx", "cell_id", "total_count")


def route_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alternative of each valid stored request with bounds, samples and score."""
    return routes.route_report(_directions(spark, tables_dir), cells.cell_sex_map(spark, tables_dir),
                               grid.preset_grid())


def route_danger_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's routes ordered by danger per sampled point, so that long and short ones compare fairly."""
    return routes.rank_routes(route_report(spark, tables_dir))


def route_length_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each route of the valid requests followed through the cells it crosses, weighed by their complaints."""
    return routes.length_exposure(_directions(spark, tables_dir), cells.cell_sex_map(spark, tables_dir), grid.preset_grid())


def route_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole answer to each stored request: its routes with flat bounds, decoded paths and danger scores."""
    return routes.route_responses(_directions(spark, tables_dir), cells.cell_sex_map(spark, tables_dir), grid.preset_grid())
