"""Jobs over areas of the map: stored boundary features and the areas of stored routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.areas import count_in_polygons, count_in_rectangles
from blotter.operators.grid import preset_grid
from blotter.plans.cells import clean_complaints
from blotter.plans.routes import route_bounds
from blotter.sources.geojson import parse_features
from blotter.sources.tables import read_area_features, table_path


def scan_area_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw borough and neighbourhood features with typed geometry and properties."""
    raw = read_area_features(spark, table_path(tables_dir, "area_features"))
    return parse_features(raw.select("feature_id", "layer", "feature"))


def _victim_counts() -> dict[str, Column]:
    sex = F.col("VIC_SEX")
    return {"total_count": F.lit(True), "male": sex == "M", "female": sex == "F"}


def route_area_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean complaints inside the map area of every stored route, with victim counts."""
    areas, complaints = route_bounds(spark, tables_dir), clean_complaints(spark, tables_dir)
    counted = count_in_rectangles(areas, complaints, preset_grid(), _victim_counts())
    return counted.drop("south", "west", "north", "east")


def area_complaint_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean complaints inside every stored borough and neighbourhood boundary, with victim counts."""
    named = lambda key: F.try_element_at("properties", F.lit(key))
    name = F.when(F.col("layer") == "neighbourhood", named("ntaname")).when(F.col("layer") == "borough", named("boro_name"))
    areas = scan_area_features(spark, tables_dir).select("feature_id", "layer", name.alias("name"), "polygons")
    return count_in_polygons(areas, clean_complaints(spark, tables_dir), preset_grid(), _victim_counts()).drop("polygons")
