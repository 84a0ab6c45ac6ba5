"""Jobs that watch over the data: dropped rows, surges, near repeats, changed exports, label variants."""

from __future__ import annotations

import os
import random

import duckdb
import pytest

from blotter.operators import changes, grid, hotspots, near_repeats
from blotter.operators.changes import compare_exports
from blotter.operators.labels import label_code_book
from blotter.plans import cells, cells_sql, reports, reports_sql
from conftest import assert_same, duck

CASES = [
    ("quarantine", cells.quarantine_complaints, cells_sql.QUARANTINE_COMPLAINTS_SQL),
    ("near_repeats", cells.near_repeat_profile, cells_sql.NEAR_REPEAT_PROFILE_SQL),
    ("surges", reports.precinct_surges, reports_sql.PRECINCT_SURGES_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, tables, name, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert assert_same(job(spark, tables_dir), duck(tables_dir), sql) > 0


def test_dropped_and_clean_rows_are_all_rows(spark, odd):
    dropped, clean = cells.quarantine_complaints(spark, odd), cells.clean_complaints(spark, odd)
    assert dropped.count() + clean.count() == spark.read.parquet(os.path.join(odd, "complaints.parquet")).count()


def test_exports_are_compared_by_their_distinct_rows(spark):
    earlier = [("a", 1, "x"), ("a", 1, "x"), ("b", 1, None), ("c", None, "x"), ("d", 1, "x"), ("d", 2, "x"), ("e", 1, "x"), ("f", 1, "x"), (None, 1, "x")]
    later = [("a", 1, "x"), ("b", 1, ""), ("c", 2, "y"), ("d", 2, "x"), ("f", 1, "x"), ("f", 1, "x"), ("g", 1, "x"), (None, 2, "x")]
    old, new = (spark.createDataFrame(rows, "CMPLNT_NUM string, n int, t string") for rows in (earlier, later))
    want = {"b": ("changed", ["t"]), "c": ("changed", ["n", "t"]), "d": ("changed", None), "e": ("removed", None), "g": ("added", None)}
    assert {r[0]: (r[1], r[2]) for r in compare_exports(old, new).collect()} == want
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {r[0]: (r[1], r[2]) for r in compare_exports(new, old).collect()} == {k: (swapped[c], n) for k, (c, n) in want.items()}


def plain_form(label):
    upper = "".join(c.upper() if "a" <= c <= "z" else c for c in label)
    return " ".join(x for x in upper.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if x)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain_code_book(counts):
    """Groups from comparing every two labels of a code. ``counts``: (code_column, code, label) and their rows."""
    group, known = {k: k for k in counts}, {}
    changed = True

    def variants(x, y):
        a, b = sorted((plain_form(x[2]), plain_form(y[2])))
        if (a, b) not in known:
            known[a, b] = 4 * edits(a, b) <= max(len(a), len(b))
        return known[a, b]

    by_code = {}
    for k in counts:
        by_code.setdefault(k[:2], []).append(k)
    while changed:
        changed = False
        for keys in by_code.values():
            for x in keys:
                for y in keys:
                    if group[y] < group[x] and variants(x, y):
                        group[x], changed = group[y], True
    best = {}
    for k, n in counts.items():
        best[group[k]] = min(best.get(group[k], (0, "")), (-n, k[2])) if group[k] in best else (-n, k[2])
    return sorted((*k, n, best[group[k]][1]) for k, n in counts.items())


def _counts(rows):
    counts = {}
    for ky, label, pd, text in rows:
        for key in (("KY_CD", ky, label), ("PD_CD", pd, text)):
            if None not in key and key[2] != "(null)":
                counts[key] = counts.get(key, 0) + 1
    return counts


def test_label_variants_equal_comparing_every_pair(spark):
    # Made-up labels: a few words with edits, in any case and spacing, over few codes.
    rng = random.Random(11)
    words = ["PETIT LARCENY", "GRAND LARCENY", "GRAND LARCENY OF MOTOR VEHICLE", "ARSON", "RAPE", "A", "", "FÉLONY", "ASSAULT 3 & RELATED OFFENSES"]

    def label():
        text = rng.choice(words)
        for _ in range(rng.choice([0, 0, 1, 2, 3, 7])):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(["", "X", " ", "  ", "é", "\t"]) + text[at + rng.randrange(2) :]
        return rng.choice([text, text.lower(), text + " ", " \n" + text, "(null)", None])

    rows = [(rng.choice([1, 2, None]), label(), 7, label()) for _ in range(260)]
    df = spark.createDataFrame(rows, "KY_CD int, OFNS_DESC string, PD_CD int, PD_DESC string")
    assert sorted(tuple(r) for r in label_code_book(df).collect()) == plain_code_book(_counts(rows))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_stored_labels(spark, request, tables):
    path = os.path.join(request.getfixturevalue(tables), "complaints.parquet")
    rows = duckdb.sql(f"SELECT KY_CD, OFNS_DESC, PD_CD, PD_DESC FROM '{path}'").fetchall()
    assert sorted(tuple(r) for r in reports.label_code_book(spark, os.path.dirname(path)).collect()) == plain_code_book(_counts(rows))


def test_only_keys_with_other_rows_are_compared_whole(spark):
    """A value that moves to another column is a change; rows of keys without changes needn't be picked."""
    rows = spark.range(1000).selectExpr("cast(id as string) AS k", "'x' AS a", "cast(null as string) AS b")
    moved = rows.selectExpr("k", "if(k = '7', b, a) AS a", "if(k = '7', a, b) AS b")
    assert [tuple(r) for r in compare_exports(rows, moved, "k").collect()] == [("7", "changed", ["a", "b"])]
    picked = [r["k"] for r in changes._rows_of(rows, rows.where("k = '7'").select("k"), "k").collect()]
    assert "7" in picked and len(picked) < 10


def test_touching_cells_meet_once(spark):
    """An incident inside the grid is spread to its cell and half of the eight around it."""
    spec = grid.preset_grid()
    cell = spark.createDataFrame([(5 * spec.cols + 5,)], "cell_id long")
    assert hotspots.spread_cells(cell, spec, near_repeats._AHEAD).count() == 5
