"""Mix document sources towards target weights by weighted random sampling.

Each source gets a word budget. A source smaller than its budget is first taken
whole as often as it fits (complete epochs); the rest of the budget is filled
by Efraimidis-Spirakis sampling: every document draws an exponential key divided
by its quality weight, documents are taken in key order, and a running sum of
their sizes says where the budget ends. The document at that point is taken in
part, so a source meets its budget to the word.

The running sum never needs a whole source in one task: keys fall into ranges,
ranges are summed first, and each range then continues from the sum before it.

Defined results: a null or blank text has size 0 and is never taken; a null
source is a source of its own, last in order; a null or non-positive weight
counts as 1; repeated rows are separate documents; an empty table gives an
empty mix. Keys depend on the document alone, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.columns import split_words
from blotter.session import checkpointed

SPACES = r"[\x20\x09-\x0D]"
ROWS_PER_RANGE = 50_000


def source_targets(
    totals: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0
) -> DataFrame:
    """Add ``target``, the words to take, to one row per source (``source``, ``source_size``).

    Sources in code point order (null last) get ``weights`` in turn and divide
    ``share`` times all words by them. No target exceeds ``max_epochs`` times its
    source; what is cut off goes to the others by weight. With sources ordered by
    capacity per weight, the capped ones come first, so one running sum tells
    which they are and what each unit of weight gets of the remainder.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    capacity = F.col("source_size") * F.lit(float(max_epochs))
    rows = totals.withColumn("_weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
    rows = rows.withColumn("_capacity", capacity).withColumn("_level", F.col("_capacity") / F.col("_weight"))
    everything = Window.partitionBy()
    upto = Window.orderBy("_level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_budget", F.sum("source_size").over(everything) * F.lit(float(share)))
    filled = F.sum("_capacity").over(upto) + F.col("_level") * (
        F.sum("_weight").over(everything) - F.sum("_weight").over(upto)
    )
    rows = rows.withColumn("_capped", filled <= F.col("_budget"))
    open_weight = F.sum(F.when(~F.col("_capped"), F.col("_weight"))).over(everything)
    used = F.coalesce(F.sum(F.when(F.col("_capped"), F.col("_capacity"))).over(everything), F.lit(0.0))
    target = F.when(F.col("_capped"), F.col("_capacity")).otherwise(
        F.col("_weight") * (F.col("_budget") - used) / open_weight
    )
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2.0,
    quality: DataFrame | None = None,
    seed: int = 17,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Every document, without its text, with ``size``, ``source_size``, ``target`` and ``taken`` (words the mix takes).

    ``taken`` counts repeats: a document in two complete epochs has twice its
    size. ``quality`` has a positive ``weight`` for each ``doc_id``; documents with higher
    ones are more likely to be in the fractional epoch. Columns of ``docs`` stay, except those
    that carry the names of the new ones. Texts are read once and never shuffled.
    """
    added = {"text", "size", "source_size", "target", "taken"}
    # The columns of the documents travel in one, so that none can clash with those used here.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]).alias("row")
    rows = docs.select(row, "doc_id", "source", F.size(split_words(F.col("text"), SPACES)).cast("long").alias("size"))
    weight = F.lit(1.0)
    if quality is not None:
        rows = rows.join(quality.select("doc_id", "weight"), "doc_id", "left")
        weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(1.0)
    # A number strictly between 0 and 1 that belongs to the document.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    rows = rows.withColumn("key", -F.log(uniform) / weight).withColumn("rate", F.pow(F.lit(2.0), F.floor(F.log2(weight))))
    rows = checkpointed(rows.select("row", "doc_id", "source", "size", "key", "rate"))

    rates = rows.groupBy("source", "rate").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    totals = rates.groupBy("source").agg(F.sum("size").alias("source_size"))
    mixed = rates.groupBy("source").agg(F.sum("n").alias("n_rows"), F.sort_array(F.collect_list(F.struct("rate", "n"))).alias("rates"))
    targets = source_targets(totals, weights, share, max_epochs).withColumnRenamed("source", "of")
    targets = targets.join(mixed, F.col("of").eqNullSafe(F.col("source"))).drop("source")
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("range", key_range(rows_per_range))

    before = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("of", "range").agg(F.sum("size").alias("words"))
    offset = F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")
    ranges = ranges.select(F.col("of").alias("range_of"), F.col("range").alias("range_no"), offset)
    rows = rows.join(ranges, F.col("of").eqNullSafe(F.col("range_of")) & (F.col("range") == F.col("range_no")))
    running = (
        Window.partitionBy("of", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start = F.col("offset") + F.sum("size").over(running) - F.col("size")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.round(F.col("target")).cast("long") - epochs * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), left - start))
    taken = F.least(F.lit(float(max_epochs)) * F.col("size"), epochs * F.col("size") + part)
    return rows.select("row.*", "size", "source_size", "target", taken.cast("long").alias("taken"))


def key_range(rows_per_range: int) -> Column:
    """The number of the range that ``key`` falls into, in key order, with about as many rows in each.

    Keys of documents with weight ``w`` are exponential with rate ``w``. The share of a source's
    keys below a given one follows from how many documents have which rate; rates are rounded
    down to powers of two (``rates``), so a source has few of them.
    """
    below = F.aggregate("rates", F.lit(0.0), lambda total, r: total + r["n"] * (1 - F.exp(-r["rate"] * F.col("key"))))
    return F.floor(below / F.col("n_rows") * F.ceil(F.col("n_rows") / F.lit(rows_per_range)))


QUALITY_WEIGHTS = {1: 2.0, 0: 0.5}


def mix_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``mix_sources`` with documents labelled good four times as likely as those labelled poor."""
    weight = F.coalesce(
        *[F.when(F.col("quality") == label, F.lit(w)) for label, w in QUALITY_WEIGHTS.items()], F.lit(1.0)
    )
    return mix_sources(docs, quality=labels.groupBy("doc_id").agg(F.max(weight).alias("weight")))
