"""GeoJSON in and out.

Boundary features arrive as one Feature per row (JSON text). They are parsed
with ``from_json`` on the executors; the coordinates are first taken as raw
JSON text and then parsed at the nesting depth their geometry type implies,
so Polygons and MultiPolygons land in one four-level array column.

On the way out, layers are written as one Feature object per line: a single
FeatureCollection document cannot be split across tasks, a file of features
can, and map tools read it line by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ])),
])
_RING = T.ArrayType(T.ArrayType(T.DoubleType()))
_POLYGON = T.ArrayType(_RING)
_MULTIPOLYGON = T.ArrayType(_POLYGON)


def parse_features(df: DataFrame, feature: str = "feature") -> DataFrame:
    """Replace the Feature text column by ``geometry_type``, ``polygons``, ``properties``.

    ``polygons`` is a list of polygons, each a list of rings of
    ``[longitude, latitude]`` positions in file order; a Polygon becomes a
    one-element list. Both geometry columns are NULL for a null geometry.
    Properties become a text-to-text map (empty for ``{}``).
    """
    parsed = df.withColumn("_f", F.from_json(F.col(feature), _FEATURE))
    gtype = F.col("_f.geometry.type")
    coords = F.col("_f.geometry.coordinates")
    polygons = (
        F.when(gtype == "Polygon", F.array(F.from_json(coords, _POLYGON)))
        .when(gtype == "MultiPolygon", F.from_json(coords, _MULTIPOLYGON))
    )
    return parsed.select(
        *[c for c in df.columns if c != feature],
        gtype.alias("geometry_type"),
        polygons.alias("polygons"),
        F.col("_f.properties").alias("properties"),
    )


def scan_feature_collections(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature of every GeoJSON FeatureCollection file below ``path``.

    ``source_file`` is the file's name, or its folder's where files lie in folders named
    ``source_file=NAME``; ``feature_idx`` is the feature's place in the file. The other columns
    are those of :func:`parse_features`.

    Files with one feature per line, as most map tools write them, are split across tasks. If
    any file below ``path`` is laid out otherwise, each file is read by one task.
    """
    lines = spark.read.text(path)
    feature = F.regexp_replace("value", r"^[\s,]+|[\s,]+$", "")
    is_feature = F.coalesce(F.get_json_object(feature, "$.type") == "Feature", F.lit(False))
    if not lines.where(F.col("value").contains('"Feature"') & ~is_feature).isEmpty():
        files = spark.read.text(path, wholetext=True)
        listed = F.from_json("value", "features array<string>")["features"]
        return parse_features(files.select(_source(files), F.posexplode(listed).alias("feature_idx", "feature")))

    # The features of one split of a file are numbered in a row, so its first number and those before it give their places.
    split = ["_file", "_start"]
    found = lines.where(is_feature).select(
        _source(lines), feature.alias("feature"), F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
    ).withColumn("_number", F.monotonically_increasing_id())
    splits = found.groupBy(split).agg(F.min("_number").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    place = (F.col("_number") - F.col("_first") + F.col("_before")).cast("int").alias("feature_idx")
    return parse_features(found.join(splits, split).select("source_file", place, "feature"))


def _source(files: DataFrame) -> Column:
    named = F.col("source_file").cast("string") if "source_file" in files.columns else F.col("_metadata.file_name")
    return named.alias("source_file")


def sink_feature_collections(features: DataFrame, path: str, order: str, feature: str = "feature") -> None:
    """Write one FeatureCollection file per ``source_file``, one feature per line in the order of ``order``.

    Lines pass through the writing tasks one by one; no file is ever held in memory.
    """
    # Valid JSON has line breaks only between its parts, where a space says the same.
    text = F.regexp_replace(feature, r"[\r\n]+", " ")
    place = Window.partitionBy("source_file").orderBy(order)
    ends = Window.partitionBy("source_file").orderBy(order).rowsBetween(-1, 1)
    lines = features.select("source_file", F.col(order), text.alias("text"))
    lines = lines.withColumn("number", F.row_number().over(place)).withColumn("near", F.count("*").over(ends))
    first = F.col("number") == 1
    last = F.col("near") < F.when(first, 2).otherwise(3)
    value = F.concat(
        F.when(first, '{"type": "FeatureCollection", "features": [\n').otherwise(""), "text", F.when(last, "\n]}").otherwise(",")
    )
    lines.select("source_file", value.alias("value")).write.partitionBy("source_file").text(path)


def sink_features(features: DataFrame, path: str, feature: str = "feature", mode: str = "errorifexists") -> None:
    """Write a column of Feature JSON texts as newline-delimited GeoJSON files."""
    features.select(F.col(feature).alias("value")).write.mode(mode).text(path)
