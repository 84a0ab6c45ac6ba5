"""Jobs over a folder of tables: each is a function of (spark, tables_dir) and returns one result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import contamination, language, licenses, lines, mixing, near_duplicates, neighbours, pages, phrases, suffixes, warc
from blotter.session import scratch_path
from blotter.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix towards target source weights takes."""
    mixed = mixing.mix_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, searched among all."""
    vectors = read(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit_languages(docs.where(~held_out))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licenses each document names or quotes."""
    return licenses.license_report(read(spark, tables_dir, "documents"))


def repeated_line_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the groups of lines that stand in an earlier place."""
    docs = read(spark, tables_dir, "documents")
    return lines.dedup_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = contamination.contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def recurring_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in passages of earlier ones, and a digest of the rest."""
    found = phrases.remove_recurring_passages(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document stand in repeated long strings, and a digest of the rest."""
    found = suffixes.remove_repeated_strings(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicate documents that each document belongs to."""
    return near_duplicates.near_duplicate_classes(read(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    table = read(spark, tables_dir, "pages")
    found = pages.extract_main_text(table, pages.fit_pages(table))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page written to archives and read back through their index: its payload and how it is stored."""
    table, folder = read(spark, tables_dir, "pages"), scratch_path(spark, "archives")
    warc.write_archives(table, folder)
    return warc.captured_payloads(warc.index_archives(spark, folder), table.select("url")).drop("url")
