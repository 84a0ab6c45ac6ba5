"""Streaming versions of the trend and route-scoring jobs (those of the cell maps are in :mod:`blotter.streaming.maps`).

Both read files arriving in a table folder with Structured Streaming,
keep their progress (and any state) in a checkpoint folder, and publish
through ``foreachBatch`` with writes that are idempotent per batch id, so a
batch replayed after a stop or an executor loss rewrites the same output
instead of adding to it.

* Yearly offense series: a stateful complete-mode aggregation; the full
  series is published as a new version after each batch.
* Route report: requests are deduplicated by id in the state store, so a
  request arriving twice, late or not, is scored once; each batch's scored
  routes are appended under the batch id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from blotter import schema
from blotter.functions.dates import report_year
from blotter.operators import cleaning, grid, profiles, routes, spatial
from blotter.sources import versions
from blotter.sources.tables import read_complaints, stream_table, table_path


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_yearly_by_offense_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                                 max_files_per_batch: int | None = None) -> None:
    """Process every complaint file now in ``source_dir`` and stop.

    Calling it again with the same checkpoint resumes after the last
    committed batch, reading only files that arrived since. Readers find the table
    ``yearly_by_offense`` with :func:`blotter.sources.versions.read_published`.
    """
    stream = stream_table(spark, source_dir, "complaints", schema.COMPLAINTS, max_files_per_batch)
    series = (
        stream.where(F.col("RPT_DT").isNotNull())
        .select(report_year("RPT_DT").alias("year"), "OFNS_DESC")
        .groupBy("year", "OFNS_DESC").agg(F.count(F.lit(1)).alias("n"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        versions.publish(spark, output_dir, batch_id, {"yearly_by_offense": batch})

    query = (series.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    _run_to_end(query)


def cell_sex_map_from(raw: DataFrame) -> DataFrame:
    """The flagship cell map of a raw complaint table."""
    spec = grid.preset_grid()
    indexed = spatial.assign_cells(cleaning.clean_complaints(raw), spec, edges="closed")
    return profiles.cell_sex_map(indexed, spec)


def run_route_report_stream(spark: SparkSession, source_dir: str, cells: DataFrame, checkpoint_dir: str,
                            output_dir: str, max_files_per_batch: int | None = None) -> None:
    """Score route responses arriving in ``source_dir`` against a fixed cell table.

    ``cells`` is written once to the checkpoint folder (unless already there)
    so every batch, and every restart, scores against the same counts.
    """
    cells_dir = os.path.join(checkpoint_dir, "cells")
    try:
        fixed_cells = spark.read.parquet(cells_dir)
    except AnalysisException:
        cells.select("cell_id", "total_count").write.mode("overwrite").parquet(cells_dir)
        fixed_cells = spark.read.parquet(cells_dir)
    spec = grid.preset_grid()

    stream = stream_table(spark, source_dir, "directions", schema.DIRECTIONS, max_files_per_batch)
    fresh = stream.dropDuplicates(["request_id"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Each request id reaches exactly one batch: the state store dropped later copies.
        scored = routes.route_report(batch, fixed_cells, spec, deduplicate=False)
        scored.write.mode("overwrite").parquet(os.path.join(output_dir, f"batch_id={batch_id}"))

    query = (fresh.writeStream.foreachBatch(publish)
             .option("checkpointLocation", os.path.join(checkpoint_dir, "offsets"))
             .trigger(availableNow=True).start())
    _run_to_end(query)


def read_route_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """All scored routes appended so far."""
    return spark.read.parquet(output_dir).drop("batch_id")


def cells_for_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell counts of the whole complaint table, read once for route scoring."""
    return cell_sex_map_from(read_complaints(spark, table_path(tables_dir, "complaints")))
