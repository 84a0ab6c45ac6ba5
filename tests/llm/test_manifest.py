"""Hash trees against a plain construction, on rows made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from blotter.llm import manifest
from blotter.llm.manifest import dataset_proofs, folded_roots

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for every leaf the hashes beside its way up."""
    level, proofs, under = leaves, [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = [list(range(i, min(i + 2, len(level)))) for i in range(0, len(level), 2)]
        for run in runs:
            for x in run:
                for leaf in under[x]:
                    proofs[leaf] += [level[y] for y in run if y != x]
        under = [[leaf for x in run for leaf in under[x]] for run in runs]
        level = [H(*[level[x] for x in run]) for run in runs]
    return level[0], proofs


def plain_proofs(rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    by_lang = {}
    for doc_id, text, lang, source, n_chars in rows:
        by_lang.setdefault(lang, []).append((doc_id, H(*map(field, (doc_id, source, lang, n_chars, text)))))
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: plain_tree([leaf for _, leaf in sorted(by_lang[x])]) for x in langs}
    root, upper = plain_tree([trees[x][0] for x in langs])
    return sorted((doc_id, leaf, trees[x][0], root, "".join(proof + up))
                  for x, up in zip(langs, upper) for (doc_id, leaf), proof in zip(sorted(by_lang[x]), trees[x][1]))


@pytest.mark.parametrize("size,levels", [(0, 10), (1, 10), (7, 10), (203, 2), (130, 3)])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, size, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)  # small blocks, so that trees span several
    rng = random.Random(size)
    langs = ["en", "en", "en", "de", None, "", "é", "z"] if size > 1 else [None]
    rows = [(i * 3 % 1009, rng.choice([None, "", "a b", "ü" * 40]), rng.choice(langs), rng.choice([None, "s"]), rng.choice([None, 5]))
            for i in range(size)]
    rows += rows[:2]  # repeated rows
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    proofs = dataset_proofs(docs.withColumnRenamed("nothing", "x"))
    got = folded_roots(proofs).collect()
    shown = sorted((r["doc_id"], *(bytes(r[c]).hex() for c in ("leaf", "subroot", "root", "proof"))) for r in got)
    assert shown == (plain_proofs(rows) if rows else [])
    assert all(r["folded_root"] == r["root"] for r in got)


def test_a_changed_document_gives_another_root(spark):
    rows = [(i, f"text {i}", "en", "s", i) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    fields = lambda text: manifest.record_digest(docs.doc_id, docs.source, docs.lang, docs.n_chars, text)
    found = docs.withColumn("found", fields(manifest.F.when(docs.doc_id == 7, "text seven").otherwise(docs.text)))
    checked = folded_roots(dataset_proofs(found, "found"), "found")
    assert [r["doc_id"] for r in checked.where("folded_root <> root").collect()] == [7]
