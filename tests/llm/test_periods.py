"""Runs in texts against a brute-force search, on rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from blotter.llm.periods import collapse_runs, find_runs, run_digest


def plain_runs(w):
    """Every stretch with smallest period q and at least max(6, 4q) words that can't be extended."""
    n, found = len(w), []
    for q in range(1, n // 4 + 1):
        start = 0
        while start < n:
            end = start + q
            while end < n and w[end] == w[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                smaller = any(all(w[i] == w[i - p] for i in range(start + p, end)) for p in range(1, q))
                if not smaller:
                    found.append((start, end - start, q))
            start = max(start + 1, end - q + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    for _ in range(400):
        words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(70))]
        for _ in range(rng.randrange(3)):
            piece = [rng.randrange(4) for _ in range(rng.randrange(1, 9))] * rng.randrange(2, 9)
            at = rng.randrange(len(words) + 1)
            words[at:at] = piece[: len(piece) - rng.randrange(3)]
        assert find_runs(np.array(words, np.int64)) == plain_runs(words), words


def test_collapsed_texts(spark):
    rows = [
        (1, None), (2, ""), (3, " \n "), (4, "a b c d e f"), (5, "ha " * 6), (6, "x ha  ha\tha ha ha\nha y"), (6, "ha " * 5),
        (7, "to be " * 4 + "to see"), (8, "é\u2003é é é é é é"), (9, "a " * 50_000 + "b"),
        (10, "p q r " * 5 + "z " + "u " * 10),
    ]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, runs string, n_words int")
    got = sorted((r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapse_runs(docs).collect())
    assert got == sorted([
        (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (4, 6, [], "a b c d e f"), (5, 6, [(0, 6, 1)], "ha"),
        (6, 8, [(1, 6, 1)], "x ha y"), (6, 5, [], "ha ha ha ha ha"), (7, 10, [(0, 9, 2)], "to be see"),
        (8, 6, [], "é\u2003é é é é é é"), (9, 50_001, [(0, 50_000, 1)], "a b"),
        (10, 26, [(0, 15, 3), (16, 10, 1)], "p q r z u"),
    ])
    figures = {r["doc_id"]: r[1:6] for r in run_digest(collapse_runs(docs.where("doc_id > 6"))).collect()}
    assert figures == {7: (1, 0, 9, 2, 4500), 8: (0, None, None, None, None), 9: (1, 0, 50_000, 1, 50_000_000),
                       10: (2, 16, 10, 1, 10_000)}
    assert collapse_runs(docs.limit(0)).count() == 0
