"""Cell maps and series kept current while complaint records arrive.

The cleaning rules look at the whole table: an id that repeats, however late, removes its earlier record, and
an offense code counts only while it has exactly two labels. So earlier counts may have to be taken back.

Two levels of state make a batch cost what it brings and changes, not what came before:

* Per complaint id, the stream's state store holds the number of its records and what the first of them
  would count. A batch yields a row with sign +1 for each new id and one with sign -1 for each id that
  has just become repeated.
* Sums of these signs per (code, label) and per (code, cell) are small tables: their size follows the codes
  and the grid, not the records. Each batch adds its own sums to them. The label rule is applied when the maps
  are made from them, so a code that gains or loses a label brings or takes all its cells at once.

Every batch's tables are published together under the batch's number.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import presets, schema
from blotter.functions.dates import is_valid_date, report_year
from blotter.operators import grid, profiles, spatial
from blotter.operators.cleaning import in_box
from blotter.session import cleared_after, configured
from blotter.sources.tables import stream_table
from blotter.sources.versions import latest_version, publish, read_published

# One entry per complaint id outgrows any heap, so the state lives on the executors' disks, behind a cache of fixed size.
_STORE = "spark.sql.streaming.stateStore."
_STATE_ON_DISK = {
    _STORE + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    _STORE + "rocksdb.changelogCheckpointing.enabled": "true",
    _STORE + "rocksdb.boundedMemoryUsage": "true",
    _STORE + "rocksdb.maxMemoryUsageMB": "500",
}
_COUNTS = ("total_count", "male", "female")
_DETAILS = ("KY_CD", "OFNS_DESC", "SUSP_AGE_GROUP", "Latitude", "Longitude", "VIC_SEX", "VIC_AGE_GROUP", "VIC_RACE")


def _grouped_arrivals(records: DataFrame, with_series: bool) -> DataFrame:
    """The stream's keyed state: one entry per complaint id and, if asked for, per year and label of the offense series.

    Both kinds share one aggregation, so that one batch updates all tables. ``batch`` is the time that Spark
    gave to the running batch; it is the same if the batch is repeated. The stamps of an id's records tell how
    many of them are older than the batch.
    """
    detail = F.when(is_valid_date("CMPLNT_FR_DT") & in_box() & F.col("KY_CD").isNotNull(), F.struct(*_DETAILS))
    entry = lambda kind, key, year, what: F.struct(
        F.lit(kind).alias("kind"), F.col(key).alias("key"), year.alias("year"), what.alias("detail"))
    entries = [F.when(F.col("CMPLNT_NUM").isNotNull(), entry("id", "CMPLNT_NUM", F.lit(None).cast("int"), detail))]
    if with_series:
        of_series = entry("series", "OFNS_DESC", report_year("RPT_DT"), F.when(F.lit(False), detail))
        entries.append(F.when(F.col("RPT_DT").isNotNull(), of_series))
    now = F.unix_micros(F.current_timestamp())
    keyed = records.select(F.explode(F.array(*entries)).alias("e"), now.alias("stamp")).where("e is not null")
    stamped = F.struct(F.col("stamp"), F.col("e.detail").alias("detail"))
    grouped = keyed.groupBy(*[F.col(f"e.{c}").alias(c) for c in ("kind", "key", "year")]).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("stamp").cast("decimal(20,0)")).alias("stamps"),
        F.min(stamped).alias("first"), F.max(stamped).alias("last"))
    return grouped.withColumn("batch", now)


def _signed(batch: DataFrame) -> DataFrame:
    """Records to count (``sign`` 1) or to take back (-1) after a batch, from the updated state of its ids."""
    first, last, now = F.col("first"), F.col("last"), F.col("batch")
    older = F.when(first["stamp"] != now, first).when(last["stamp"] != now, last)
    others = F.col("n") - 1
    was_single = F.col("stamps") == older["stamp"] + others * now  # all but one of the records came with this batch
    sign = F.when(F.col("n") == 1, 1).when(was_single, -1)
    what = F.when(F.col("n") == 1, first["detail"]).otherwise(older["detail"])
    changed = batch.where(F.col("kind") == "id").select(sign.alias("sign"), what.alias("detail"))
    return changed.where("sign is not null and detail is not null").select("sign", "detail.*")


def _added(spark: SparkSession, state: str, version: int | None, name: str, new: DataFrame,
           keys: Sequence[str], sums: Sequence[str], how: Callable[[str], Column] = F.sum) -> DataFrame:
    """The state table ``name`` of an earlier version with the rows of ``new`` added; rows that count nothing go."""
    both = new if version is None else read_published(spark, state, name, version).unionByName(new)
    return both.groupBy(*keys).agg(*[how(c).cast("long").alias(c) for c in sums]).where(F.col(sums[0]) != 0)


def _counted_cells(labels: DataFrame, cells: DataFrame) -> DataFrame:
    """The cell counts of the offense codes that have exactly two labels."""
    codes = labels.groupBy("KY_CD").agg(F.count(F.lit(1)).alias("labels")).where("labels = 2").select("KY_CD")
    return cells.join(codes, "KY_CD", "left_semi")


def _run(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str, by: Sequence[str], with_series: bool,
         tables: Callable[[DataFrame, DataFrame], dict[str, DataFrame]], max_files_per_batch: int | None) -> None:
    spec, state = grid.preset_grid(), os.path.join(checkpoint_dir, "state")
    records = stream_table(spark, source_dir, "complaints", schema.COMPLAINTS, max_files_per_batch)

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.DISK_ONLY)
        with cleared_after(spark):
            before = latest_version(spark, state, before=batch_id)
            signed = _signed(batch)
            labels = signed.where("OFNS_DESC is not null").groupBy("KY_CD", "OFNS_DESC").agg(F.sum("sign").alias("n"))
            kept = signed.where(F.col("SUSP_AGE_GROUP").isin(list(presets.SUSPECT_AGE_ALLOWED)))
            held = lambda sex: F.sum(F.when(F.col("VIC_SEX") == sex, F.col("sign")).otherwise(0))
            cells = spatial.assign_cells(kept, spec, edges="closed").groupBy("KY_CD", "cell_id", *by).agg(
                F.sum("sign").alias("total_count"), held("M").alias("male"), held("F").alias("female"))
            series = batch.where(F.col("kind") == "series").select("year", F.col("key").alias("OFNS_DESC"), "n")
            publish(spark, state, batch_id, {
                "labels": _added(spark, state, before, "labels", labels, ["KY_CD", "OFNS_DESC"], ["n"]),
                "cells": _added(spark, state, before, "cells", cells, ["KY_CD", "cell_id", *by], _COUNTS),
                # A pair's number only grows, so the largest one is the latest.
                "series": _added(spark, state, before, "series", series, ["year", "OFNS_DESC"], ["n"], F.max),
            })
            labels, cells, series = (read_published(spark, state, t, batch_id) for t in ("labels", "cells", "series"))
            publish(spark, output_dir, batch_id, tables(_counted_cells(labels, cells), series))
        batch.unpersist()

    with configured(spark, _STATE_ON_DISK):  # a stream keeps the settings that it starts with
        query = (_grouped_arrivals(records, with_series).writeStream.outputMode("update").foreachBatch(update)
                 .option("checkpointLocation", os.path.join(checkpoint_dir, "offsets")).trigger(availableNow=True).start())
    query.awaitTermination()


def run_cell_sex_map_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                            max_files_per_batch: int | None = None) -> None:
    """Keep the table ``cell_sex_map`` in ``output_dir`` current over the complaint files in ``source_dir``.

    Works on every file present and stops; calling it again with the same checkpoint goes on after the last
    finished batch. Read the result with :func:`blotter.sources.versions.read_published`.
    """
    spec = grid.preset_grid()
    tables = lambda cells, series: {"cell_sex_map": profiles.sex_map_from_counts(cells, spec)}
    _run(spark, source_dir, checkpoint_dir, output_dir, (), False, tables, max_files_per_batch)


def run_map_tables_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                          max_files_per_batch: int | None = None) -> None:
    """As :func:`run_cell_sex_map_stream`, for all tables that route scores, maps and charts read.

    These are ``cell_sex_map``, ``dominant_age_band``, ``dominant_race`` and ``yearly_by_offense``; readers get each
    new version of the four at once.
    """
    spec = grid.preset_grid()

    def tables(cells: DataFrame, series: DataFrame) -> dict[str, DataFrame]:
        sex, age, race = profiles.profiles_from_breakdown(cells, spec)
        return {
            "cell_sex_map": sex,
            "dominant_age_band": profiles.dominant_category(age, "VIC_AGE_GROUP", presets.AGE_CODES),
            "dominant_race": profiles.dominant_category(race, "VIC_RACE", presets.RACE_CODES),
            "yearly_by_offense": series.select("year", "OFNS_DESC", "n"),
        }

    _run(spark, source_dir, checkpoint_dir, output_dir, ("VIC_AGE_GROUP", "VIC_RACE"), True, tables, max_files_per_batch)
