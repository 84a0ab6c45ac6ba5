"""Jobs over table folders against brute force, and every stage of the corpus pipeline; all rows are made up for the tests."""

from __future__ import annotations

import random
import re
import tempfile
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blotter.llm import jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars int"
LOWER = {i: i + 32 for i in range(65, 91)}
UPPER = {small: capital for capital, small in LOWER.items()}  # letters beyond a-z keep their case


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def made_up_texts():
    rng = random.Random(8)
    vocabulary = [a + b for a in ["ba", "Ko", "lu", "mé", "ni"] for b in ["ra", "st", "ve", "XI", "7"]]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = {"b": prose(40), "a": prose(13), "c": "Lone item", "d": None, "e": "", "f": prose(20)}
    items["g"] = items["a"]
    cut = items["b"].split()
    texts = [None, "", "...", prose(400), items["b"], f"{prose(9)}, {items['b'].translate(UPPER)}! {prose(9)}", " ".join(cut[5:30]),
             " ".join(cut[5:17]), prose(50) + " lone ITEM " + prose(50), "lone item", f"{items['a']} {items['f']}", items["a"] * 2,
             "MIT License", f"{prose(8)} the MIT-license, or Apache License. GNU general public\nlicense {prose(5)} mit license",
             "general public licenses", "Apache  license " * 5]
    return items, texts + texts[3:6] + [prose(rng.randrange(60)) for _ in range(20)]


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    items, texts = made_up_texts()
    docs = [(i, t, ["en", None][i % 2], [None, "a", "b"][i % 3], None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(0, 30, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, items, texts


def test_benchmark_overlap_equals_brute_force(spark, tables):
    folder, items, texts = tables
    want = {}
    for i, text in enumerate(texts):
        w = words(text)
        hit, found = set(), set()
        for name, item in items.items():
            x = words(item)
            size = min(13, len(x))
            for window in {tuple(x[j : j + size]) for j in range(len(x) - size + 1)} if x else ():
                for at in range(len(w) - size + 1):
                    if tuple(w[at : at + size]) == window:
                        hit.update(range(at, at + size))
                        found.add(name)
        digest = sha256(",".join(sorted(found)).encode()).hexdigest()
        want[i] = (len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w))
    got = jobs.benchmark_overlap(spark, folder).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) for r in got} == want


def test_named_licenses_equal_brute_force(spark, tables):
    folder, _, texts = tables
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    want = {}
    for i, text in enumerate(texts):
        w = words(text)
        places = sorted((at, label) for phrase, label in phrases.items() for at in range(len(w)) if tuple(w[at : at + len(phrase)]) == phrase)
        starts = [at for at, _ in places]
        want[i] = (len(w), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
    got = jobs.license_notices(spark, folder).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in got} == want
    assert all(set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) for r in got)


def test_pipeline_stages(spark, tables):
    folder, _, texts = tables
    docs = jobs.read(spark, folder, "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert out.columns[:5] == docs.columns
        kept[name] = {r["doc_id"] for r in out.collect()}
        assert kept[name] <= set(range(len(texts)))
        assert stage(spark, docs.limit(0), folder).count() == 0
    copies = [(3, len(texts) - 23), (4, len(texts) - 22), (5, len(texts) - 21)]
    assert not kept["language_id"] & {0, 1, 2}                                         # nothing to read
    assert all((a in kept["near_dedup"]) and (b not in kept["near_dedup"]) for a, b in copies)
    assert not kept["decontamination"] & {4, 5, 6} and {0, 1, 3, 7} <= kept["decontamination"]


def test_a_run_of_the_pipeline(spark, tables):
    mix = corpus_pipeline.run(spark, tables[0])
    assert mix.columns == ["doc_id", "text", "lang", "source", "n_chars", "taken"]
    assert mix.where(F.col("taken") <= 0).count() == 0
