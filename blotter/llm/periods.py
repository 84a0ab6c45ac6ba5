"""Finds stretches of text that repeat themselves, such as a phrase that a generator got stuck in.

A run is a stretch of words with a smallest period (words one period apart are equal) that no neighbouring word
extends. Within each text, suffixes that start alike form classes. Classes are united by decreasing length of
their common prefix, as in Kruskal's algorithm, each with its positions in order. Two positions that become
neighbours in a class while their distance is within the common prefix are the start of a run: its
period is the distance, and it goes on for the prefix after the second one.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import blocks, cover, gram_hashes

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4


def _suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes with equal beginnings side by side, and the common prefix of each with the next.

    Ranks are refined by doubling: those of twice the length come from pairs of ranks, and stay for
    measuring the prefixes.
    """
    n = len(ids)
    ranks, at = [np.unique(ids, return_inverse=True)[1]], 1
    while ranks[-1].max() < n - 1:
        rest = np.zeros(n, np.int64)
        rest[: n - at] = ranks[-1][at:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + rest, return_inverse=True)[1])
        at *= 2
    order = np.argsort(ranks[-1])
    a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        rank = np.append(ranks[level], (-1, -2))  # beyond the end nothing is equal
        same = rank[np.minimum(a, n)] == rank[np.where(b < n, b, n + 1)]
        for x in (a, b, common):
            x[same] += 1 << level
    return order, common


def _neighbours(order: np.ndarray, common: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Positions that become neighbours in a class, with the common prefix at which their classes unite."""
    joins = np.flatnonzero(common >= least)
    joins = joins[np.argsort(-common[joins], kind="stable")]
    parent, members = {}, {}

    def top(i: int) -> int:
        while (up := parent.setdefault(i, i)) != i:
            parent[i] = i = parent[up]
        return i

    for i, length in zip(joins.tolist(), common[joins].tolist()):
        a, b = top(i), top(i + 1)
        large, small = (members.pop(x, None) or [int(order[x])] for x in (a, b))
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        parent[b], members[a] = a, large
        for x in small:
            insort(large, x)
        new = set(small)
        for x in small:
            k = bisect_left(large, x)
            if k and large[k - 1] not in new:
                yield large[k - 1], x, length
            if k + 1 < len(large) and large[k + 1] not in new:
                yield x, large[k + 1], length


def find_runs(ids: np.ndarray, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of numbers, by start and period."""
    prefix = least - least // periods  # of a shortest run, what follows its first period
    if len(ids) < least:
        return []
    grams = np.sort(gram_hashes(ids.astype(np.uint64), prefix))
    if not (grams[1:] == grams[:-1]).any():
        return []
    found = []
    for start, other, length in _neighbours(*_suffixes(ids), prefix):
        period = other - start
        long = length + period >= max(least, periods * period)
        if long and (not start or ids[start - 1] != ids[other - 1]):
            found.append((start, length + period, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every document.

    ``runs`` lists ``start, length, period``, counted in words (runs of characters other than ASCII white space)
    from 0. ``collapsed`` is the text with only the first period of each run, its words joined by one space. A null or
    empty text has no words, no runs and an empty ``collapsed``. Repeated rows are treated each on its own;
    other columns are not read. Texts are worked on one by one inside the tasks, with no shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sizes, runs, texts = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = (text or b"").split()
                codes: dict[bytes, int] = {}
                ids = np.fromiter(map(codes.setdefault, words, count()), np.int64, len(words))
                found = find_runs(ids)
                if found:
                    start, length, period = np.array(found).T
                    gone = cover(start + period, start + length, len(words))
                    texts.append(b" ".join([words[i] for i in np.flatnonzero(~gone).tolist()]))
                else:
                    texts.append(b" ".join(words))
                sizes.append(len(words))
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
            kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(runs, kind), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def run_digest(found: DataFrame) -> DataFrame:
    """The result of :func:`collapse_runs` in figures: number of runs, the one with the most periods, and digests.

    Among runs with equally many periods the first one counts, then the one with the shorter period.
    """
    power = F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("power"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    best = found.withColumn("best", F.array_max(power))
    start, length, period = -F.col("best.start"), F.col("best.length"), -F.col("best.period")
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(F.try_divide(1000 * length, period)).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
