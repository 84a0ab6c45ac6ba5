"""Find license notices in texts by diagonal voting.

Every pair of neighbouring words of a text is hashed and joined to the places where
that pair stands in the license templates. A hit votes for a diagonal: the word at which
the template would have to start. A phrase that stands in the text word for word
collects all its votes on one diagonal; a reworded notice spreads them over
neighbouring ones, which are merged before the votes are counted. The span that they
point to is then compared with the template word by word, so the same words in another
order, or far apart, are no notice.

All work is native Spark SQL; the templates are few, so they are broadcast.

Defined results: a null text has no words; a document without a hit gets no labels and
score 0; ``doc_id`` names a document, so repeated rows all get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.columns import let, split_words

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"

#: Phrases that name a license by themselves, and its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Usual notices, found also when some words differ.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with the license": "apache",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this work is licensed under a creative commons attribution": "cc",
}
#: Share of a notice's word pairs that must be found, and of its words that must stand in
#: their order; how far apart the diagonals of one notice may lie.
COVERAGE, DRIFT = 0.7, 6


def words(text: Column) -> Column:
    """Lower-cased words of a text; a null text has none."""
    return split_words(F.lower(text), SEPARATORS)


def template_pairs(spark, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per word pair of each template: its hash, place, and what the template is."""
    rows = [(n, text.split(), label, exact) for n, (text, label, exact) in enumerate(
        [*((t, label, True) for t, label in phrases.items()), *((t, label, False) for t, label in notices.items())]
    )]
    pairs = [
        (t, i, a, b, len(ws) - 1, label, exact)
        for t, ws, label, exact in rows
        for i, (a, b) in enumerate(zip(ws, ws[1:]))
    ]
    table = spark.createDataFrame(
        pairs, "template int, place int, first string, second string, pairs int, label string, exact boolean"
    )
    return table.withColumn("pair", F.xxhash64("first", "second"))


def spelled_notices(spark, notices: dict[str, str], first: int) -> DataFrame:
    """Each notice with a letter for each word, equal ones for equal words; templates are numbered from ``first``."""
    rows = [(first + n, "".join(chr(0x4E00 + ws.index(w)) for w in ws)) for n, ws in enumerate(map(str.split, notices))]
    return spark.createDataFrame(rows, "template int, letters string")


def _span_letters() -> Column:
    """The words between the first and last hit in ``near``, spelled like the template; ``-`` for those without a hit."""
    hits = F.flatten(F.transform("near", lambda d: F.flatten(F.transform(d["places"], lambda place: F.array(
        *(F.struct((d["diagonal"] + place + i).alias("at"), F.substring("letters", place + 1 + i, F.lit(1)).alias("letter")) for i in (0, 1))
    )))))
    return let(hits, lambda hit: let(hit["at"], lambda at: F.array_join(F.transform(
        F.sequence(F.array_min(at), F.array_max(at)),
        lambda p: let(F.array_position(at, p), lambda i: F.when(i > 0, F.get(hit, i.cast("int") - 1)["letter"]).otherwise("-")),
    ), "")))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per found notice: ``doc_id``, ``label``, ``exact``, ``start`` word, and ``coverage``.

    ``exact`` rows are places where a phrase stands word for word. Others are spans
    that at most ``1 - COVERAGE`` edits a word turn into a notice; ``coverage`` is 1 less those edits.
    """
    spark = docs.sparkSession
    templates = F.broadcast(template_pairs(spark, phrases, notices))
    pairs = let(words(F.col("text")), lambda ws: F.transform(ws, lambda w, i: F.xxhash64(w, F.get(ws, i + 1))))
    hits = docs.select("doc_id", F.posexplode(pairs).alias("at", "pair")).join(templates, "pair")
    votes = hits.groupBy(
        "doc_id", "template", "label", "exact", "pairs", (F.col("at") - F.col("place")).alias("diagonal")
    ).agg(F.collect_set("place").alias("places"))
    whole = votes.where(F.col("exact") & (F.size("places") == F.col("pairs")))

    in_order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    near = F.collect_list(F.struct("diagonal", "places")).over(in_order.rangeBetween(0, DRIFT))
    loose = votes.where(~F.col("exact")).withColumn("near", near)
    loose = loose.where(F.size(F.array_distinct(F.flatten("near.places"))) >= F.col("pairs") * COVERAGE)
    loose = loose.join(F.broadcast(spelled_notices(spark, notices, len(phrases))), "template")
    loose = loose.withColumn("coverage", 1 - F.levenshtein(_span_letters(), "letters") / F.length("letters"))
    loose = loose.where(F.col("coverage") >= COVERAGE)
    # One notice is found from several diagonals next to each other.
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > DRIFT, F.lit(True))
    loose = loose.withColumn("band", F.sum(apart.cast("int")).over(in_order))
    loose = loose.groupBy("doc_id", "template", "label", "exact", "band").agg(
        F.max_by("diagonal", F.struct("coverage", -F.col("diagonal"))).alias("diagonal"), F.max("coverage").alias("coverage")
    )
    found = ["doc_id", "label", "exact", F.greatest("diagonal", F.lit(0)).cast("long").alias("start")]
    return whole.select(*found, F.lit(1.0).alias("coverage")).unionByName(loose.select(*found, "coverage"))


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: how often and where phrases stand, the labels found, and the best coverage."""
    base = F.col("exact")
    found = scan_licenses(docs).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.count_if(base).alias("_n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(base, F.col("label")))), ",").alias("_base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("_labels"),
        F.max("coverage").alias("_score"),
    )
    counted = docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(found, F.col("doc_id") == F.col("_doc"), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("_n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("_base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("_labels", F.lit("")).alias("labels"),
        F.coalesce("_score", F.lit(0.0)).alias("score"),
    )
