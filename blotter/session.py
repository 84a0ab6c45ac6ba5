"""Session-level helpers: the shared checkpoint folder, intermediate tables and sized broadcasts."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Stream state, stream outputs and lineage cuts live under it, so they
    survive the loss of any executor. The setting must be present: a
    machine-local fallback would not be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder name under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), *parts, uuid.uuid4().hex)


# Folders that this process made and may delete again, and those of the blocks now running under cleared_after.
_MADE: set[str] = set()
_HELD: list[list[str]] = []


def made(path: str) -> str:
    """Note that this process makes the folder ``path``, so that :func:`remove_made` may delete it."""
    _MADE.add(path)
    return path


def remove_made(spark: SparkSession, path: str) -> None:
    """Delete a folder made in this run; a folder from anywhere else stays."""
    if path in _MADE:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        _MADE.discard(path)


@contextmanager
def cleared_after(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables saved inside the block once it ends.

    For work that repeats, such as a stream's batches: nothing that the block leaves behind may still read them.
    """
    _HELD.append([])
    try:
        yield
    finally:
        for path in _HELD.pop():
            remove_made(spark, path)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings inside the block and put back what was set before."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once, written under the shared checkpoint folder and read back.

    This cuts the lineage like ``DataFrame.checkpoint`` but computes the data
    once: a reliable RDD checkpoint runs the plan a second time to save it
    unless the data was cached first. The folder is new for every call.
    """
    spark = df.sparkSession
    path = made(scratch_path(spark, "tables"))
    if _HELD:
        _HELD[-1].append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    The table is saved to the shared folder first, so counting it and joining
    it do not compute it twice and the join reads a lineage-free copy.
    Above the bound the plain DataFrame is returned and Spark picks a
    shuffled join, so a table that grows with the data never lands in memory
    on every executor.
    """
    saved = checkpointed(df)
    if saved.count() <= max_rows:
        return F.broadcast(saved)
    return saved


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], query: str) -> DataFrame:
    """Run Spark SQL over DataFrames registered under the given view names.

    Each name is bound once, to the DataFrame given for it, so a later step
    can never silently read a rebound view.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
