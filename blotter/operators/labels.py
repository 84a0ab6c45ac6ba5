"""A code book: the spelling variants of each code's labels, grouped, with one standard label per group.

Labels of a code are variants when a few edits turn one into the other. Candidates come from an exact
filter instead of comparing all labels of a code: if a text is cut into one piece more than the edits allowed,
at least one piece stands unchanged, and near its place, in the other text.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import presets
from blotter.operators.groups import linked_groups
from blotter.session import checkpointed

# One edit is allowed for so many characters of the longer label. Pieces are then 2 to 4 characters long.
CHARACTERS_PER_EDIT = 4
_PIECES = (2, 3, 4)


def plain_label(label: str | Column) -> Column:
    """A label in capitals (a-z only), with single spaces inside and none around."""
    c = F.col(label) if isinstance(label, str) else label
    return F.trim(F.regexp_replace(F.translate(c, ascii_lowercase, ascii_uppercase), r"[ \t\r\n]+", " "))


def _label_counts(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """``code_column, code, label, n`` for every real label of every code."""
    counts = [
        df.where(F.col(code).isNotNull() & (F.col(label) != presets.NULL_TEXT)).groupBy(
            F.lit(code).alias("code_column"), F.col(code).alias("code"), F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
        for code, label in labels.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _variants(forms: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of node names of the plain forms (``of, node, plain``) of one code that are variants."""
    several = forms.groupBy("of").agg(F.count(F.lit(1)).alias("_k")).where("_k > 1").select("of")
    sized = forms.join(several, "of", "left_semi").withColumn("size", F.length("plain"))

    edits = F.floor(F.col("size") / CHARACTERS_PER_EDIT).cast("int")
    cut = sized.withColumn("edits", edits).where("edits > 0").withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("edits"))))
    # The first pieces are the shorter ones when the text can't be cut evenly.
    short, rest = F.floor(F.col("size") / (F.col("edits") + 1)).cast("int"), F.col("size") % (F.col("edits") + 1)
    longer = F.greatest(F.lit(0), F.col("piece") - (F.col("edits") + 1 - rest))
    start = F.col("piece") * short + longer + 1
    length = short + (F.col("piece") >= F.col("edits") + 1 - rest).cast("int")
    pieces = cut.withColumns({"at": start, "length": length}).select(
        "of", F.col("node").alias("a"), F.col("plain").alias("long"), F.col("size").alias("most"), "edits", F.col("at").alias("from"),
        F.substring("plain", F.col("at"), F.col("length")).alias("text"))

    spots = sized.where(F.col("size") >= min(_PIECES)).withColumn("length", F.explode(F.array(*map(F.lit, _PIECES))))
    spots = spots.where("length <= size").withColumn("at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    spots = spots.select("of", F.col("node").alias("b"), "plain", "size", "at", F.substring("plain", F.col("at"), F.col("length")).alias("text"))

    near = (F.abs(F.col("from") - F.col("at")) <= F.col("edits")) & F.col("size").between(F.col("most") - F.col("edits"), F.col("most"))
    candidates = pieces.join(spots, ["of", "text"]).where(near & (F.col("a") != F.col("b"))).select("a", "b", "long", "plain", "edits").distinct()
    return candidates.where(F.levenshtein("long", "plain") <= F.col("edits")).select("a", "b")


def label_code_book(df: DataFrame, labels: Mapping[str, str] = presets.CODED_LABELS) -> DataFrame:
    """``code_column, code, label, n, standard_label`` for every label of every code.

    ``labels`` maps code columns to their label columns. Case and white space never tell labels apart. Two labels
    are variants when their plain forms differ by at most one edit for every four characters of the longer
    one; variants form a group, also through other labels of the code. The standard label is the group's
    most frequent one, among equals the smallest. NULL and ``(null)`` are no labels.
    """
    counts = _label_counts(df, labels).withColumn("_plain", plain_label("label"))
    of = F.concat_ws("\n", "code_column", F.col("code").cast("string"))  # no plain form holds a line break
    counts = checkpointed(counts.withColumns({"_of": of, "_node": F.concat_ws("\n", of, "_plain")}))
    forms = counts.select(F.col("_of").alias("of"), F.col("_node").alias("node"), F.col("_plain").alias("plain")).distinct()
    groups = linked_groups(_variants(forms))
    grouped = counts.join(groups, counts["_node"] == groups["id"], "left").withColumn("_group", F.coalesce("group_id", "_node"))
    standard = grouped.groupBy("_group").agg(F.min_by("label", F.struct(-F.col("n"), "label")).alias("standard_label"))
    return grouped.join(standard, "_group").select("code_column", "code", "label", "n", "standard_label")
