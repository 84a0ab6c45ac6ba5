"""Readers for the three input tables, always with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from blotter import schema


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_complaints(spark: SparkSession, path: str) -> DataFrame:
    """Raw complaint records with the 21-column schema, read from Parquet."""
    return spark.read.schema(schema.COMPLAINTS).parquet(path)


def read_directions(spark: SparkSession, path: str) -> DataFrame:
    """Stored route responses, one row per request (retries stored twice)."""
    return spark.read.schema(schema.DIRECTIONS).parquet(path)


def read_area_features(spark: SparkSession, path: str) -> DataFrame:
    """Raw boundary features, one GeoJSON Feature text per row."""
    return spark.read.schema(schema.AREA_FEATURES).parquet(path)


def stream_table(spark: SparkSession, tables_dir: str, name: str, struct, max_files: int | None = None) -> DataFrame:
    """The files of table ``name`` read as a stream.

    The table may be one file, a folder of part files, or several of either
    whose names start with the table's; files that arrive later are read too.
    """
    reader = spark.readStream.schema(struct)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(os.path.join(tables_dir, f"{name}*.parquet"))
