"""CSV sources and sinks for exchanging result tables with other tools.

Parquet is the format between the library's own stages; CSV is offered for
the tables that charting and mapping tools read. Reads never infer a schema
on large inputs unless asked: inference is an extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.schema import COMPLAINTS

# Text comes back as it was written: outer spaces, quotes and line breaks included.
_EXACT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


# Stands for a quoted empty text while a file is read: Spark otherwise takes it for NULL, like a missing value.
_EMPTY = "\uE000empty\uE000"


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Header CSV. With a schema, columns are read as text and cast by name.

    CSV schemas bind by position, so a file with extra or reordered columns
    would shift types; reading text and casting by header name avoids that.
    Values that do not cast become NULL. A missing value is NULL, a quoted empty
    one is an empty text. Without a schema, types are inferred.
    """
    if schema is None:
        return spark.read.csv(path, header=True, inferSchema=True)
    return _typed(scan_csv_strings(spark, path), schema)


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether texts in CSV files hold line breaks: then some line has a quote that it doesn't close."""
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"')))
    return not spark.read.text(path, lineSep="\n").where((quotes % 2 == 1) | line.rlike("\r.")).isEmpty()


def scan_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with every column as text. A missing value is NULL, a quoted empty one an empty text.

    Files are split across tasks unless texts hold line breaks; a first pass over the lines finds out.
    """
    raw = spark.read.options(**_EXACT, multiLine=has_line_breaks(spark, path), emptyValue=_EMPTY).csv(path)
    return raw.select(*[F.when(F.col(f"`{c}`") == _EMPTY, "").otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns])


def _typed(raw: DataFrame, schema: T.StructType) -> DataFrame:
    return raw.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])


def import_complaints(spark: SparkSession, path: str) -> DataFrame:
    """A raw complaint export (CSV with a header) as the typed complaint table that all jobs start from.

    Columns are found by name, in any order; others are dropped. Where texts hold line
    breaks, a file is read by one task: such exports should come in several files.
    """
    return scan_csv_typed(spark, path, COMPLAINTS)


def scan_result_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reload a result table written as header CSV part files, typed by ``schema``.

    Header lines repeated inside a file (as when part files were concatenated)
    are dropped: a row whose every field equals its column name is a header.
    Repeated headers are detected before casting, so they cannot turn into
    rows of NULLs. An empty text and a missing value stay two things.
    """
    raw = scan_csv_strings(spark, path)
    names = [f.name for f in schema.fields]
    is_header = F.lit(True)
    for n in names:
        is_header = is_header & (F.col(f"`{n}`") == F.lit(n))
    kept = raw.where(~F.coalesce(is_header, F.lit(False)))
    return _typed(kept, schema)


def sink_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """Write a CSV folder of part files (fails if it exists unless ``mode`` says otherwise)."""
    df.write.mode(mode).options(**_EXACT | {"header": header}).csv(path)
