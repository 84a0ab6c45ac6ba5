"""Find benchmark passages in training texts by winnowing.

A passage is ``WINDOW`` consecutive words of a benchmark item, or a whole shorter item.
Of every passage one short run of words is marked, the one with the smallest hash. Equal
passages mark the same run wherever they stand, so every passage that documents and
benchmark share shows up when the marks are joined. Each common mark is then extended
to the passages around it, which are compared word by word.

Defined results: a null text has no words; an item without words has no passage; a document
counts as contaminated when at least one word in twenty lies in such a passage; ``doc_id``
names a document, so repeated rows all get the same result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import LETTER_WORDS, Words, blocks, gram_hashes, winnow
from blotter.llm.columns import let, split_words

WINDOW = 13
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def marked_run(size: int) -> int:
    """How many words are marked of a passage of ``size`` words."""
    return (size + 1) // 2


def _marks(sizes: Sequence[int], by_length: int):
    """Batches of (id, text) to rows (id, size, mark, low, high): spans ``low`` to ``high`` of ``size`` words chose ``mark``.

    With ``by_length`` above 0 a text only has spans of that many words, or one of
    its own length when it is shorter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = Words(batch.column(1), LETTER_WORDS, lower=True)
            hashes = words.hashes()
            for size in sizes:
                k = marked_run(size)
                grams = gram_hashes(hashes, k)
                at, low, high = winnow(grams, words.row, k, size - k + 1)
                if by_length:
                    own = np.minimum(words.count[words.row[at]], by_length) == size
                    at, low, high = at[own], low[own], high[own]
                row = words.row[at]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row)),
                        pa.array(np.full(len(at), size, np.int32)),
                        pa.array(grams[at].view(np.int64)),
                        pa.array((low - words.first[row]).astype(np.int32)),
                        pa.array((high - words.first[row]).astype(np.int32)),
                    ],
                    names=["id", "size", "mark", "low", "high"],
                )

    return run


def lowered_words(text: Column) -> Column:
    """Words of a text with A-Z in lower case."""
    return split_words(F.translate(text, UPPER, LOWER), SEPARATORS)


def spans(words: Column, low: Column, high: Column, size: Column) -> Column:
    """Every ``size`` consecutive words that start at ``low`` to ``high``, with their start."""
    return F.transform(
        F.sequence(low, high),
        lambda at: F.struct(at.alias("start"), F.array_join(F.slice(words, at + 1, size), " ").alias("passage")),
    )


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every benchmark passage in a document: ``doc_id``, ``start`` word, ``size`` in words, and ``item_id``."""
    schema = f"id {docs.schema['doc_id'].dataType.simpleString()}, size int, mark long, low int, high int"
    items = benchmark.select("item_id", lowered_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(window))
    passages = items.select(
        "item_id", F.inline(let(F.col("words"), lambda w: spans(w, F.lit(0), F.size(w) - size, size)))
    ).select("item_id", "passage").distinct()
    sizes = sorted(r[0] for r in items.select(size).distinct().collect())  # at most ``window`` numbers
    item_marks = (
        benchmark.select(F.lit(0).cast(docs.schema["doc_id"].dataType).alias("id"), "text")
        .mapInArrow(_marks(range(1, window + 1), window), schema)
        .select("size", "mark")
        .distinct()
    )
    marks = docs.select("doc_id", "text").mapInArrow(_marks(sizes, 0), schema).join(item_marks, ["size", "mark"])
    places = marks.groupBy(F.col("id").alias("doc_id")).agg(F.collect_set(F.struct("size", "low", "high")).alias("places"))
    found = docs.select("doc_id", "text").join(places, "doc_id")
    extend = lambda w: F.flatten(
        F.transform(
            "places",
            lambda p: F.transform(
                spans(w, p["low"], p["high"], p["size"]),
                lambda s: F.struct(s["start"].alias("start"), p["size"].alias("size"), s["passage"].alias("passage")),
            ),
        )
    )
    found = found.select("doc_id", F.inline(let(lowered_words(F.col("text")), extend)))
    return found.join(passages, "passage").select("doc_id", "start", "size", "item_id").distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: its words, how many lie in benchmark passages, and whose passages they are."""
    found = find_passages(docs, benchmark, window)
    hit = found.select("doc_id", "start", "size").distinct()
    hit = hit.select("doc_id", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("size") - 1)).alias("word"))
    hit = hit.distinct().groupBy(F.col("doc_id").alias("_doc")).agg(F.count(F.lit(1)).alias("_n_hit"))
    items = found.groupBy(F.col("doc_id").alias("_found")).agg(
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("_items")
    )
    rows = docs.select("doc_id", F.size(split_words(F.col("text"), SEPARATORS)).cast("long").alias("n_words"))
    rows = rows.join(hit.join(items, F.col("_doc") == F.col("_found")), F.col("doc_id") == F.col("_doc"), "left")
    n_hit, listed = F.coalesce("_n_hit", F.lit(0)), F.coalesce("_items", F.array().cast("array<string>"))
    return rows.select(
        "doc_id",
        "n_words",
        n_hit.cast("long").alias("n_hit"),
        listed.alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )
