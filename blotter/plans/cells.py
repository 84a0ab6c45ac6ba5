"""Jobs over the complaint table: cleaning, cell indexing, cell profiles, layers.

Every function takes the Spark session and the folder holding the input
tables and returns a lazy DataFrame; the matching writers live in
:mod:`blotter.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import presets
from blotter.functions.dates import parse_date, report_year
from blotter.operators import cleaning, forecast, grid, hotspots, layers, near_repeats, profiles, spatial
from blotter.session import checkpointed
from blotter.sources.tables import read_complaints, table_path


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_complaints(spark, table_path(tables_dir, "complaints"))


def clean_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean complaints as the cleaning job has always produced them."""
    return cleaning.clean_complaints(_raw(spark, tables_dir))


def clean_complaints_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean complaints as intended: all codes, label overrides, NULLs as UNKNOWN."""
    return cleaning.clean_complaints(_raw(spark, tables_dir), corrected=True)


def clean_light(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row plus ``SUSP_RACE_UPDATED``."""
    return cleaning.clean_light(_raw(spark, tables_dir))


def index_complaints_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean complaints with the id of every preset cell whose closed box holds them."""
    return spatial.assign_cells(clean_complaints(spark, tables_dir), grid.preset_grid(), edges="closed")


def index_complaints_half_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean complaints with the one preset cell whose half-open box holds them."""
    return spatial.assign_cells(clean_complaints(spark, tables_dir), grid.preset_grid(), edges="half_open")


def cell_sex_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per occupied preset cell: counts, sex-ratio class and bounds."""
    return profiles.cell_sex_map(index_complaints_to_cells(spark, tables_dir), grid.preset_grid())


def cell_sex_map_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`cell_sex_map`, with classes 3 and 5 in use."""
    return profiles.cell_sex_map(index_complaints_to_cells(spark, tables_dir), grid.preset_grid(), corrected=True)


def quarantine_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record that the full cleaning drops, with the reason."""
    return cleaning.dropped_complaints(_raw(spark, tables_dir))


def near_repeat_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offense code, whether complaints draw further ones close by and soon after."""
    spec = grid.preset_grid()
    clean = clean_complaints_corrected(spark, tables_dir).where("KY_CD is not null")
    placed = spatial.assign_cells(clean, spec, edges="half_open")
    return near_repeats.near_repeat_profile(placed.withColumn("day", F.unix_date(parse_date("CMPLNT_FR_DT"))), spec)


def cell_yearly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per occupied preset cell and report year, the clean complaints: where incidents grow or shrink."""
    return profiles.cell_yearly_counts(index_complaints_to_cells(spark, tables_dir))


def precinct_cell_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per precinct (NULL included), the preset cells its clean complaints fall in, with their number."""
    return profiles.precinct_cells(index_complaints_to_cells(spark, tables_dir))


def cell_age_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (cell, victim age band) present: count and class code."""
    return profiles.cell_category_profile(index_complaints_to_cells(spark, tables_dir),
                                          "VIC_AGE_GROUP", presets.AGE_CODES)


def cell_race_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (cell, victim race) present: count and class code."""
    return profiles.cell_category_profile(index_complaints_to_cells(spark, tables_dir),
                                          "VIC_RACE", presets.RACE_CODES)


def dominant_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell, the victim age band with the most complaints."""
    return profiles.dominant_category(cell_age_profile(spark, tables_dir), "VIC_AGE_GROUP", presets.AGE_CODES)


def dominant_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell, the victim race with the most complaints."""
    return profiles.dominant_category(cell_race_profile(spark, tables_dir), "VIC_RACE", presets.RACE_CODES)


def cell_profile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per occupied cell: sex counts and class with the dominant age band and race.

    The three profiles are sums over one small per-(cell, age, race) breakdown
    (at most cells x 42 rows), saved once to the shared checkpoint folder, so
    the complaints are scanned, cleaned and shuffled once rather than once per
    profile.
    """
    spec = grid.preset_grid()
    breakdown = checkpointed(profiles.cell_breakdown(index_complaints_to_cells(spark, tables_dir)))
    sex, age_profile, race_profile = profiles.profiles_from_breakdown(breakdown, spec)
    age = profiles.dominant_category(age_profile, "VIC_AGE_GROUP", presets.AGE_CODES)
    race = profiles.dominant_category(race_profile, "VIC_RACE", presets.RACE_CODES)
    return profiles.cell_profile_summary(sex, age, race, spec)


def complaint_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preset cells with significantly many clean complaints in and around them, joined into connected hotspots."""
    return hotspots.find_hotspots(index_complaints_half_open(spark, tables_dir), grid.preset_grid())


def cell_danger_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per preset cell, the complaints of the latest report year: foretold from the years before, and counted."""
    dated = index_complaints_half_open(spark, tables_dir).select("cell_id", report_year("RPT_DT").alias("year"))
    return forecast.forecast_cells(dated.where(F.col("year").isNotNull()))


def grid_whole_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The preset analysis grid's cells (independent of the complaint rows)."""
    return grid.grid_cells(spark, grid.preset_grid())


def grid_true_quarter_mile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-cell grid with true quarter-mile cells."""
    return grid.grid_cells(spark, grid.preset_grid(corrected=True))


def grid_covering_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The covering grid used for map layers, with each cell's ring."""
    return grid.with_ring(grid.grid_cells(spark, grid.preset_covering_grid()))


def export_grid_geojson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The covering grid as GeoJSON polygon features, one per cell."""
    cells = grid_covering_cells(spark, tables_dir)
    return cells.select("cell_id", layers.polygon_feature("coordinates").alias("feature"))


def sex_class_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every preset cell with its sex-ratio class (5 when empty) and colour."""
    cells = grid.grid_cells(spark, grid.preset_grid())
    return layers.class_layer(cells, cell_sex_map(spark, tables_dir), presets.SEX_PALETTE,
                              presets.EMPTY_SEX_CLASS, grid.preset_grid())


def age_class_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every preset cell with its dominant victim age class (7 when none) and colour."""
    cells = grid.grid_cells(spark, grid.preset_grid())
    return layers.class_layer(cells, dominant_age_band(spark, tables_dir), presets.AGE_PALETTE,
                              presets.FALLBACK_CLASS, grid.preset_grid())


def race_class_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every preset cell with its dominant victim race class (7 when none) and colour."""
    cells = grid.grid_cells(spark, grid.preset_grid())
    return layers.class_layer(cells, dominant_race(spark, tables_dir), presets.RACE_PALETTE,
                              presets.FALLBACK_CLASS, grid.preset_grid())


def join_within_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Covering-grid polygons carrying the statistics of the occupied cell they lie in."""
    polygons = grid_covering_cells(spark, tables_dir).select(
        F.col("cell_id").alias("polygon_id"), "coordinates")
    boxes = cell_sex_map(spark, tables_dir)
    joined = spatial.join_within(polygons, boxes, grid.preset_grid())
    return joined.select("polygon_id", "cell_id", "total_count", "male", "female", "class_code", "coordinates")

