"""Map layers: grid polygons with a class code and a colour."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.grid import GridSpec, cell_ring, per_cell


def class_colour(code: str | Column, palette: Mapping[int, str]) -> Column:
    """Colour name of a class code from a literal palette; NULL when unknown."""
    c = F.col(code) if isinstance(code, str) else code
    pairs = []
    for k, v in palette.items():
        pairs += [F.lit(int(k)), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def class_layer(grid: DataFrame, classes: DataFrame, palette: Mapping[int, str], default: int,
                spec: GridSpec | None = None) -> DataFrame:
    """Every grid cell with its class (``default`` when it has none) and colour.

    ``grid`` has ``cell_id`` and bounds; ``classes`` has ``cell_id`` and
    ``class_code``. Given the grid's ``spec``, the class table (at most one
    row per cell) is broadcast when the grid is small enough, so the cell
    table is never shuffled.
    """
    cls = classes.select("cell_id", F.col("class_code").alias("_cls"))
    if spec is not None:
        cls = per_cell(cls, spec)
    joined = grid.join(cls, on="cell_id", how="left")
    code = F.coalesce(F.col("_cls"), F.lit(default)).cast("int")
    return joined.select(
        "cell_id",
        code.alias("class_code"),
        class_colour(code, palette).alias("colour"),
        cell_ring().alias("coordinates"),
    )


def polygon_feature(ring: str | Column = "coordinates", properties: Column | None = None) -> Column:
    """A GeoJSON Feature object (as JSON text) for a single-ring polygon.

    ``properties`` is an optional struct column; without it the feature has
    no properties member, as the plain grid export has none.
    """
    r = F.col(ring) if isinstance(ring, str) else ring
    geometry = F.struct(F.lit("Polygon").alias("type"), F.array(r).alias("coordinates"))
    fields = [F.lit("Feature").alias("type"), geometry.alias("geometry")]
    if properties is not None:
        fields.append(properties.alias("properties"))
    return F.to_json(F.struct(*fields))


def layer_features(layer: DataFrame) -> DataFrame:
    """A class layer as GeoJSON features carrying an integer ``COLOUR`` property."""
    props = F.struct(F.col("class_code").alias("COLOUR"), F.col("colour").alias("colour_name"))
    return layer.select("cell_id", polygon_feature("coordinates", props).alias("feature"))
