"""Turn a table of raw documents into a training mix, in five stages.

Each stage is a function of (spark, docs, tables_dir) that works on all documents its
predecessor kept. ``run`` saves every stage's result under the shared checkpoint folder and
continues from the saved copy, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import contamination, language, lines, mixing, near_duplicates
from blotter.llm.jobs import read
from blotter.session import checkpointed


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in one of the languages that the labelled ones have; texts without letters go."""
    found = language.identify_languages(docs, language.fit_languages(docs), keep_text=True)
    clear = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= language.AMBIGUOUS)
    return found.where(clear).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without groups of lines that stand in an earlier place; those with nothing else go."""
    short = lines.dedup_lines(docs)
    left = short.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every class of near duplicates."""
    classes = near_duplicates.near_duplicate_classes(docs)
    return docs.join(classes.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't give away benchmark items."""
    found = contamination.contamination(docs, read(spark, tables_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, with ``taken``: how many of its words to use, repeats counted."""
    mixed = mixing.mix_documents(docs.select("doc_id", "text", "source"), read(spark, tables_dir, "labels"))
    taken = mixed.where("taken > 0").groupBy("doc_id").agg(F.max("taken").alias("taken"))
    return docs.join(taken, "doc_id").select(*docs.columns, "taken")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_benchmark_texts),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, tables_dir))
    return docs
