"""Corpus operators against brute-force versions on small rows made up for the tests.

The rows hold nulls, empty and repeated texts, copies, a very long text, and columns with the names of results.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blotter.llm import contamination, language, licenses, lines, mixing, near_duplicates, phrases, suffixes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score string"
PLAIN = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    words = [a + b for a in "abcdefgh" for b in ("lor", "min", "tas", "ü", "X")]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", "  "]) for _ in range(n))
    base, passage = text(300), text(30)
    near = base.split(" ")
    near[40] = "changed"
    texts = [None, "", "  \n ", "one", "one", base, base, " ".join(near), text(4000)]
    texts += [text(20) + passage + text(20) for _ in range(6)] + [passage, "same " * 200, "é" * 900]
    return texts + [text(rng.randrange(1, 80)) for _ in range(15)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", None][i % 2], [None, "a", "b"][i % 3], 0, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_recurring_passages(docs, empty, texts):
    first, want = {}, {}
    for i, t in enumerate(texts):
        w = PLAIN.findall(t or "")
        gone = set()
        for j in range(len(w) - 12):
            if first.setdefault(tuple(w[j : j + 13]), i) < i:
                gone.update(range(j, j + 13))
        want[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    assert {r[0]: tuple(r[1:]) for r in phrases.remove_recurring_passages(docs).collect()} == want
    assert phrases.remove_recurring_passages(empty).count() == 0


def test_only_passages_in_several_places_are_searched(monkeypatch):
    """Copies of one text need no search; a passage in different surroundings is found in each."""
    made, build = [], phrases.ahocorasick.Automaton
    words = [[f"{t}{i}" for i in range(20)] for t in "abc"]
    shared = [f"s{i}" for i in range(13)]
    texts = [" ".join(w) for w in (words[0], words[1][:5] + shared, shared + words[2][:4])]
    monkeypatch.setattr(phrases.ahocorasick, "Automaton", lambda *kind: made.append(build(*kind)) or made[-1])
    found = phrases.locate(pa.array(texts), np.array([3, 4, 2]), np.array([9, 4, 2]))
    assert found.to_pylist() == [[3] * 8, [None] * 5 + [2], [2] + [None] * 4]
    assert [len(automaton) for automaton in made] == [1]


def test_repeated_strings(docs, empty, texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[j : j + 400] for b in data for j in range(len(b) - 399))
    want = {}
    for i, b in enumerate(data):
        gone = bytearray(len(b))
        for j in range(len(b) - 399):
            if seen[b[j : j + 400]] > 1:
                gone[j : j + 400] = b"\1" * 400
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        want[i] = (len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g))
    got = suffixes.remove_repeated_strings(docs).collect()
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in got} == want
    assert suffixes.remove_repeated_strings(empty).count() == 0


def test_near_duplicates(docs, empty, texts):
    bags = {}
    for i, t in enumerate(texts):
        if w := PLAIN.findall(t or ""):
            bags[i] = Counter(tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4)))
    want = {i: i for i in range(len(texts))}
    for b in bags:
        for a in bags:
            if a < b and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
                want = {i: want[a] if c == want[b] else c for i, c in want.items()}
    assert {r[0]: r[1] for r in near_duplicates.near_duplicate_classes(docs).collect()} == want
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_near_duplicates_between_classes_of_a_frequent_band(spark, monkeypatch):
    """Versions of one text with different edits: some pairs are near duplicates, others just miss."""
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", 7)
    rng = random.Random(5)
    texts = []
    for _ in range(40):
        words = [f"w{i}" for i in range(200)]
        for at in rng.sample(range(200), rng.randrange(1, 7)):
            words[at] = f"x{rng.random()}"
        texts.append(" ".join(words))
    bags = [Counter(tuple(t.split()[j : j + 5]) for j in range(196)) for t in texts]
    pairs = [(a, b) for b in range(40) for a in range(b)]
    want = {(a, b) for a, b in pairs if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total()}
    assert 50 < len(want) < len(pairs) - 50
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    signatures = docs.mapInArrow(near_duplicates._signatures, "doc_id long, text_hash long, registers array<int>")
    for classes in ("doc_id", "doc_id % 2"):
        rows = signatures.selectExpr("doc_id", "registers", f"{classes} AS class_id")
        found = [tuple(r) for r in near_duplicates.links_between_classes(rows, docs).collect()]
        apart = {(a, b) for a, b in want if classes == "doc_id" or a % 2 != b % 2}
        nearby = {(r.a, r.b) for r in near_duplicates.band_pairs(rows, near_duplicates.NEIGHBOURS).collect()}
        assert len(found) == len(set(found)) and set(found) <= apart <= set(found) | nearby


def test_contamination(spark, docs, empty, texts):
    items = spark.createDataFrame([(1, re.sub("[a-z]", lambda c: c[0].upper(), texts[15])), (2, None), (3, "One"), (3, "one"), (4, "")], "item_id int, text string")
    got = {r.doc_id: r for r in contamination.contamination(docs, items).collect()}
    assert len(got) == len(texts)
    assert got[3].items == ["3"] and got[3].contaminated and got[3].n_hit == 1
    assert got[9].items == ["1"] and got[9].n_hit >= 30
    assert not got[0].contaminated and got[0].n_words == 0
    assert contamination.contamination(empty, items).count() == 0
    assert not any(r.contaminated for r in contamination.contamination(docs, items.limit(0)).collect())


def test_line_groups_go_but_for_the_first(spark, empty):
    block = "\n".join(f"line {i} of a long notice" for i in range(40))
    rows = [(1, "intro\n" + block), (2, "another start\nand more\n" + block + "\nend"), (3, None), (4, "a\nb"), (5, "single"), (6, "single")]
    got = {r.doc_id: r for r in lines.dedup_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got[1].text == rows[0][1] and got[1].n_removed == 0
    assert got[2].n_removed >= 25 and got[2].text.startswith("another start") and got[2].text.endswith("end")
    assert got[2].n_lines - got[2].n_removed == len(got[2].text.split("\n"))
    assert got[3].text is None and got[3].n_lines == 0 and got[5].text == got[6].text == "single"
    assert lines.dedup_lines(empty).count() == 0


@pytest.mark.parametrize("blank", ["", "\n"])
def test_short_line_groups_go_whole(spark, blank):
    """Passages of 2 to 6 lines between different surroundings."""
    own = lambda name, n: f"\n{blank}".join(f"{name} has line {i}" for i in range(n))
    rows, want = [], {}
    for n in range(2, 7):
        for k in range(8):
            passage = own(f"passage {n} {k}", n)
            for copy in range(3):
                around = [own(f"{side} {n} {k} {copy}", 1 + (k + copy) % 3) for side in ("start", "end")]
                rows.append((len(rows), f"\n{passage}\n".join(around)))
                want[rows[-1][0]] = "\n".join(around) if copy else rows[-1][1]
    got = lines.dedup_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r.doc_id: r.text for r in got} == want
    assert all(r.n_lines - r.n_removed == len(r.text.split("\n")) for r in got)


@pytest.mark.parametrize("blank", ["", "\n"])
def test_copies_of_whole_texts_leave_no_line(spark, blank):
    rows, want = [], {}
    for n in range(2, 13):
        for k in range(4):
            rows += [(len(rows) + copy, f"\n{blank}".join(f"text {n} {k} has line {i}" for i in range(n))) for copy in range(2)]
            want |= {rows[-2][0]: rows[-2][1], rows[-1][0]: ""}
    got = lines.dedup_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r.doc_id: r.text for r in got} == want
    assert all(r.n_removed == (0 if r.text else r.n_lines) for r in got)


def test_line_groups_within_a_text(spark):
    rows = [(1, "x\nx\nx"), (2, "a\nb\nc\na\nb\nd"), (3, "y\ny\ny\ny\ny"), (4, "x\n\nb\n"), (5, "\n\nc\na\n\n"), (6, "\n\n"), (None, "a\nb")]
    got = {r.doc_id: r.text for r in lines.dedup_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {1: "x\nx\nx", 2: "a\nb\nc\nd", 3: "y\ny", 4: "x\n\nb\n", 5: "", 6: "\n\n", None: "a\nb"}


def test_licenses(spark, empty):
    notice = next(t for t, label in licenses.NOTICES.items() if label == "bsd").replace("modification", "any change")
    rows = [(1, "The MIT License. mit-license"), (2, None), (3, notice), (4, "general public"), (5, "GENERAL public\nlicense")]
    got = {r.doc_id: r for r in licenses.license_report(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert tuple(got[1]) == (1, 5, 2, 1, 3, "mit", "mit", 1.0)
    assert tuple(got[2]) == (2, 0, 0, None, None, "", "", 0.0)
    assert got[3].base_labels == "" and got[3].labels == "bsd" and 0.7 <= got[3].score < 1
    assert got[4].labels == "" and got[5].labels == "gpl"
    assert licenses.license_report(empty).count() == 0


def test_license_notices_are_compared_word_by_word(spark):
    """Notices with made-up changes, some of which leave no notice."""
    notice = next(t for t, label in licenses.NOTICES.items() if label == "bsd").split()
    pairs = [" ".join(notice[i : i + 2]) for i in range(0, len(notice), 2)]
    around = "of the and in the with the " * 40
    texts = {
        "pairs in reverse order": " ".join(f"{a} {b}" for a, b in reversed(list(zip(notice, notice[1:])))),
        "a foreign word after every pair": " other ".join(pairs),
        "half of it": " ".join(notice[:12]),
        "whole": " ".join(notice),
        "whole between usual words": around + " ".join(notice) + " " + around,
        "two words more": " ".join([*notice[:9], "quite", "freely", *notice[9:]]),
        "twice": " ".join([*notice, *["word"] * 50, *notice]),
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id string, text string"))
    starts = {}
    for r in found.collect():
        assert r.label == "bsd" and not r.exact
        starts.setdefault(r.doc_id, []).append((r.start, round(r.coverage, 2)))
    n = len(notice)
    assert {name: sorted(s) for name, s in starts.items()} == {
        "whole": [(0, 1.0)],
        "whole between usual words": [(280, 1.0)],
        "two words more": [(0, round(1 - 2 / n, 2))],
        "twice": [(0, 1.0), (n + 50, 1.0)],
    }


def test_languages_of_held_out_texts(spark, empty):
    words = {"en": "the of and that with this from", "de": "der und nicht auch über einen für", "fr": "le des une être avec où très"}
    rng = random.Random(2)
    say = lambda lang, n: " ".join(rng.choice(words[lang].split()) for _ in range(n))
    rows = [(i, say(lang, 30), lang) for i, lang in enumerate(list(words) * 20)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(i, say(lang, 12), lang) for i, lang in enumerate(list(words) * 5)] + [(98, None, "en"), (99, "12 - 34!", "en")]
    found = language.identify_languages(spark.createDataFrame(new, "doc_id long, text string, lang string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: lang for i, _, lang in new[:-2]} | {98: "und", 99: "und"}
    assert all(0 <= r.score <= 1 for r in found)
    assert language.identify_languages(spark.createDataFrame(new, "doc_id long, text string, lang string"), language.fit_languages(empty)).count() == len(new)


def test_mix_meets_its_targets(docs, empty):
    rows = mixing.mix_sources(docs, rows_per_range=4).collect()
    by_source = {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        by_source.setdefault(r.source, []).append(r)
    for own in by_source.values():
        assert sum(r.size for r in own) == own[0].source_size and own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert sorted(map(repr, rows)) == sorted(map(repr, mixing.mix_sources(docs, rows_per_range=4).collect()))
    assert mixing.mix_sources(empty).count() == 0


def test_ranges_of_the_mix_hold_about_as_many_rows(spark):
    """Weights of a third of the documents are low, so their keys lie far out; made up for the test."""
    rng = random.Random(8)
    rates = [(0.25, 2000), (1.0, 3000), (2.0, 1000)]
    keys = [(rng.expovariate(rate),) for rate, n in rates for _ in range(n)]
    rows = spark.createDataFrame(keys, "key double").withColumns(
        {"n_rows": F.lit(6000), "rates": F.array(*[F.struct(F.lit(r).alias("rate"), F.lit(n).alias("n")) for r, n in rates])}
    )
    found = rows.withColumn("range", mixing.key_range(200)).groupBy("range").agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
    found = found.orderBy("range").collect()
    assert len(found) == 30 and max(r.n for r in found) < 300
    assert all(a.high < b.low for a, b in zip(found, found[1:]))


def test_columns_named_like_helpers_stay(spark):
    names = ["_doc", "_pairs", "_short", "_key", "_source", "key", "rate", "range", "of", "row", "weight", "n_rows"]
    docs = spark.createDataFrame([(i, f"a {i}\nb {i}\nsame\nlines", "s", *range(len(names))) for i in range(4)],
                                 ", ".join(["doc_id int, text string, source string", *(f"`{n}` int" for n in names)]))
    quality = docs.select("doc_id", F.lit(0.3).alias("weight"))
    for got in (lines.dedup_lines(docs), mixing.mix_sources(docs, quality=quality)):
        assert [tuple(r) for r in got.select(names).distinct().collect()] == [tuple(range(len(names)))]
        assert got.count() == 4
