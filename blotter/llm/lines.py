"""Remove repeated groups of lines, however short and wherever they stand.

The border between two lines is the anchor: every two neighbouring lines whose bytes stand in an
earlier place too (smaller ``doc_id``, then earlier in the text) are removed there. Neighbouring
pairs overlap, so a repeated passage goes from its first line to its last, whatever is around it,
and the earliest copy of each line always stays.

All work is native Spark SQL. Hashes find the pairs that may repeat, and only those are shuffled
with their text for the byte comparison.

Defined results: a null text stays null and has no lines; single lines are never removed; blank
lines don't count as neighbours but belong to the pair around them, and a text of which only blank
lines are left becomes empty; a pair does not repeat one that it shares a line with; rows that
repeat a ``doc_id`` count as one document and all get its result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import let, unused


def join_by_id(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` with what was ``found`` for their ``doc_id``, which holds no null one.

    The null-safe comparison keeps Spark from filtering ``docs`` for one join and not for another,
    so that joins which need the same columns share one shuffle of the texts.
    """
    doc = unused(docs, "_doc")
    found = found.withColumnRenamed("doc_id", doc)
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col(doc)), how).drop(doc)


def with_lines(text: Column, body: Callable[[Column, Column], Column]) -> Column:
    """``body(lines, filled)``: the lines of a text, and the numbers of those that are not blank."""
    filled = lambda lines: F.array_compact(F.transform(lines, lambda line, i: F.when(line.rlike(r"\S"), i)))
    return let(F.split(text, "\n", -1), lambda lines: let(filled(lines), lambda at: body(lines, at)))


def pair_text(lines: Column, filled: Column, pair: Column) -> Column:
    """The text from one line that is not blank to the next such line."""
    start, end = F.get(filled, pair), F.get(filled, pair + 1)
    return F.array_join(F.slice(lines, start + 1, end - start + 1), "\n")


def repeated_pairs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and number of every pair of neighbouring lines that also stands earlier."""
    hashed = lambda lines, filled: F.transform(
        F.slice(filled, 2, F.size(filled)), lambda _, pair: F.xxhash64(pair_text(lines, filled, pair))
    )
    places = docs.select("doc_id", F.posexplode(with_lines(F.col("text"), hashed)).alias("pair", "hash"))
    place = F.struct("doc_id", "pair")
    again = places.groupBy("hash").agg(F.min(place).alias("low"), F.max(place).alias("high"))
    again = again.where(F.col("low") != F.col("high")).select("hash")
    maybe = places.where(F.col("doc_id").isNotNull()).join(again, "hash", "left_semi").groupBy("doc_id").agg(F.collect_set("pair").alias("maybe"))
    wanted = lambda lines, filled: F.transform(
        "maybe", lambda pair: F.struct(pair.alias("pair"), pair_text(lines, filled, pair).alias("body"))
    )
    bodies = join_by_id(docs.select("doc_id", "text"), maybe, "inner").select("doc_id", F.inline(with_lines(F.col("text"), wanted)))
    first = bodies.groupBy("body").agg(F.min(place).alias("first"))
    apart = ~F.col("doc_id").eqNullSafe(F.col("first.doc_id")) | (F.col("pair") > F.col("first.pair") + 1)
    return bodies.join(first, "body").where((place > F.col("first")) & apart).select("doc_id", "pair")


def without_pairs(text: Column, pairs: Column) -> Column:
    """The lines of a text that are in none of the ``pairs``, given in order."""
    def kept(lines: Column, filled: Column) -> Column:
        ends = F.concat(F.array(F.lit(-1)), F.transform(pairs, lambda pair: F.get(filled, pair + 1)))
        starts = F.concat(F.transform(pairs, lambda pair: F.get(filled, pair)), F.array(F.size(lines)))
        return F.flatten(F.zip_with(ends, starts, lambda end, start: F.slice(lines, end + 2, F.greatest(start - end - 1, F.lit(0)))))

    return with_lines(text, kept)


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated groups of lines taken out of ``text``, and the new columns ``n_lines`` and ``n_removed``."""
    pairs, result = unused(docs, "_pairs"), unused(docs, "_short")
    dropped = repeated_pairs(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set("pair")).alias(pairs))
    rows = join_by_id(docs.drop("n_lines", "n_removed"), dropped, "left")
    left = lambda kept: F.when(F.exists(kept, lambda line: line.rlike(r"\S")), kept).otherwise(F.array().cast("array<string>"))
    short = lambda kept: F.struct(F.array_join(kept, "\n").alias("text"), F.size(kept).alias("n"))
    rows = rows.withColumn(
        result, F.when(F.col(pairs).isNotNull(), let(let(without_pairs(F.col("text"), F.col(pairs)), left), short))
    )
    lines = F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1, F.lit(0)).cast("long")
    return rows.withColumns(
        {
            "n_lines": lines,
            "n_removed": F.when(F.col(result).isNull(), F.lit(0)).otherwise(lines - F.col(result)["n"]).cast("long"),
            "text": F.coalesce(F.col(result)["text"], "text"),
        }
    ).drop(pairs, result)
