"""Remove long repeated byte strings, found by sorting suffixes.

A string of ``LENGTH`` bytes is removed wherever it starts more than once in the corpus.
Each such string has one marked place, chosen by its content alone, so equal strings are
marked alike wherever they stand, and text whose mark is unique needs no sorting.
A stretch of text whose strings share a mark is compared as a whole first: equal stretches
are repeated from end to end. What remains are stretches with the same mark and different
text, at the borders of copies. One of each kind goes to the suffix sort.

Shards of these stretches are sorted by a difference cover of period three: suffixes that start
at two of three places are named by the rank of their first three letters, the names are sorted
the same way again until they tell enough text apart, and the remaining suffixes are merged in
by their first letter and the name behind it. Equal strings are then neighbours.

Defined results: a null text is empty; strings never reach from one document into
the next; ``doc_id`` names a document, and rows that repeat one are judged together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    _SYMBOLS,
    binary_array,
    blocks,
    cover,
    gather,
    gram_hashes,
    hashes_between,
    mix,
    prefix_sums,
    runs,
    spans_by_row,
    text_bytes,
    winnow,
)
from blotter.llm.members import may_contain, member_table, rows_in
from blotter.session import checkpointed

LENGTH = 400
MARKED = 200
#: Text sorted at a time; one mark with more text than that is sorted alone.
SHARD_BYTES = 1 << 18
#: Bytes per letter of the sorted string.
STRIDE = 8


def dense_ranks(*keys: np.ndarray) -> np.ndarray:
    """Ranks from 1 of rows ordered by ``keys``, the first foremost; equal rows share a rank."""
    bits = [int(k.max(initial=0)).bit_length() for k in keys]
    if sum(bits) <= 64:
        packed = keys[0].astype(np.uint64)
        for key, width in zip(keys[1:], bits[1:], strict=True):
            packed <<= np.uint64(width)
            packed |= key.astype(np.uint64)
        keys = (packed,)
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(new, dtype=np.int32) + 1
    return ranks


def smaller(ranks: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """For each row, how many of the ``counted`` rows have a smaller rank."""
    per_rank = np.bincount(ranks[counted], minlength=int(ranks.max(initial=0)) + 2)
    return (np.cumsum(per_rank) - per_rank).astype(np.int32)[ranks]


def suffix_ranks(letters: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of all suffixes of ``letters`` (positive integers), told apart by ``depth`` letters at least."""
    n = len(letters)
    s = np.concatenate([letters, np.zeros(4, letters.dtype)])
    zero, one, two = (np.arange(r, n, 3) for r in range(3))
    sample = np.concatenate([one, two])
    names = dense_ranks(s[sample], s[sample + 1], s[sample + 2])
    if depth > 3 and len(sample) > 3 and names.max() < len(names):
        # The names of the places 1, 4, 7, ... and then 2, 5, 8, ... are a string with the same order of suffixes.
        joined = np.concatenate([names[: len(one)], [0], names[len(one) :]])
        deeper = suffix_ranks(joined + 1, -(-depth // 3))
        names = np.delete(deeper, len(one))
        names = dense_ranks(names)
    rank = np.zeros(n + 5, np.int32)
    rank[sample] = names
    with_one, with_two = np.concatenate([zero, one]), np.concatenate([zero, two])
    by_one = dense_ranks(s[with_one], rank[with_one + 1])
    by_two = dense_ranks(s[with_two], s[with_two + 1], rank[with_two + 2])
    is_zero_one, is_zero_two = np.arange(len(with_one)) < len(zero), np.arange(len(with_two)) < len(zero)
    place = np.zeros(n, np.int32)
    among = smaller(names, np.ones(len(names), bool))
    place[one] = among[: len(one)] + smaller(by_one, is_zero_one)[len(zero) :]
    place[two] = among[len(one) :] + smaller(by_two, is_zero_two)[len(zero) :]
    place[zero] = smaller(by_one, np.ones(len(by_one), bool))[: len(zero)] + smaller(by_two, ~is_zero_two)[: len(zero)]
    return place


def byte_suffix_order(data: np.ndarray, length: int) -> np.ndarray:
    """Places of ``data`` in the order of what follows them, by ``length`` bytes at least."""
    padded = np.concatenate([data, np.zeros(2 * STRIDE, np.uint8)])
    n = -(-len(data) // STRIDE) + 1
    # Letters of STRIDE bytes, read from every start: one string for each remainder, end to end.
    strings = []
    for r in range(STRIDE):
        strip = np.zeros(n * STRIDE, np.uint8)
        strip[: len(padded[r : r + n * STRIDE])] = padded[r : r + n * STRIDE]
        strings.append(np.append(strip.view(">u8").astype(np.uint64), np.uint64(0)))
    letters = dense_ranks(np.concatenate(strings))
    del strings
    ranks = suffix_ranks(letters, -(-length // STRIDE) + 1)
    at = np.arange(len(data))
    return np.argsort(ranks[(at % STRIDE) * (n + 1) + at // STRIDE])


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which of ``starts`` begin a string of ``length`` bytes that begins at another of them too."""
    wanted = np.full(len(data), -1)
    wanted[starts] = np.arange(len(starts))
    order = byte_suffix_order(data, length)
    order = order[wanted[order] >= 0]
    prefix = hashes_between(prefix_sums(_SYMBOLS[data]), order, order + length)
    equal = prefix[1:] == prefix[:-1]
    found = np.zeros(len(starts), bool)
    found[wanted[order[1:][equal]]] = True
    found[wanted[order[:-1][equal]]] = True
    return found


def _stretches(step: str, table=None):
    """Stretches of text whose strings share a mark.

    ``marks``: only the marks. ``spans``: mark, hash, place and extent of those whose
    mark is in ``table``. ``texts``: the text of those whose place is in ``table``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            data, offsets = text_bytes(batch.column("text"))
            symbols = _SYMBOLS[data]
            row = np.repeat(np.arange(batch.num_rows, dtype=np.int32), np.diff(offsets))
            grams = gram_hashes(symbols, MARKED)
            at, low, high = winnow(grams, row, MARKED, LENGTH - MARKED + 1)
            if step == "marks":
                yield pa.RecordBatch.from_arrays([pa.array(grams[at].view(np.int64))], names=["mark"])
                continue
            body = hashes_between(prefix_sums(symbols), low, high + LENGTH)
            ids = np.asarray(batch.column("doc_id"))[row[at]] if len(at) else np.zeros(0, np.int64)
            start = low - offsets[row[at]]
            place = mix(mix(ids.astype(np.uint64)) + start.astype(np.uint64))
            keep = may_contain(table.value, grams[at] if step == "spans" else place)
            columns = [grams[at].view(np.int64), ids, start, high - low + 1]
            columns = [pa.array(c[keep].astype(np.int64)) for c in columns]
            if step == "spans":
                columns += [pa.array(body[keep].view(np.int64)), pa.array(place[keep].view(np.int64))]
                names = ["mark", "doc_id", "start", "width", "body", "place"]
            else:
                columns.append(binary_array(*gather(data, low[keep], high[keep] + LENGTH)))
                names = ["mark", "doc_id", "start", "width", "text"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def _sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings within shards of rows sorted by mark, as byte ranges of their documents."""

    def shard(rows: pa.Table) -> pa.RecordBatch:
        data, offsets = text_bytes(rows["text"].combine_chunks())
        ids, start, width = (np.asarray(rows[c]) for c in ("doc_id", "start", "width"))
        row = np.repeat(np.arange(len(ids)), width)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(width) - width, width)
        found = repeated_starts(data, offsets[row] + nth)
        # A run of found starts within one row is one range.
        first, last = runs(np.insert(found, np.cumsum(width)[:-1], False))
        first, last = first - row_gaps(first, width), last - 1 - row_gaps(first, width)
        low = start[row[first]] + nth[first]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[row[first]]), pa.array(low), pa.array(start[row[last]] + nth[last] + LENGTH)],
            names=["doc_id", "low", "high"],
        )

    held: list[pa.RecordBatch] = []
    for batch in batches:
        for piece in blocks([batch], limit=SHARD_BYTES // 4):
            held.append(piece)
            if sum(int(np.sum(np.asarray(b.column("width")) + LENGTH)) for b in held) >= SHARD_BYTES:
                rows = pa.Table.from_batches(held)
                marks = np.asarray(rows["mark"])
                cut = int(np.searchsorted(marks, marks[-1]))
                if cut:
                    yield shard(rows.slice(0, cut))
                    held = rows.slice(cut).to_batches()
    if held:
        yield shard(pa.Table.from_batches(held))


def row_gaps(place: np.ndarray, width: np.ndarray) -> np.ndarray:
    """How many row borders were put in before each place."""
    borders = np.cumsum(width)[:-1] + np.arange(len(width) - 1)
    return np.searchsorted(borders, place, "right")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each text outside its ranges ``low`` to ``high``."""
    for batch in blocks(batches):
        data, offsets = text_bytes(batch.column("text"))
        low, row = spans_by_row(batch.column("low"))
        high, _ = spans_by_row(batch.column("high"))
        gone = cover(low + offsets[row], high + offsets[row], len(data))
        kept = np.concatenate(([0], np.cumsum(~gone)))[offsets]
        first, _ = runs(gone)
        # A removed text may run up to the next one's removed start.
        inner = offsets[1:-1][(np.diff(offsets)[1:] > 0) & (offsets[1:-1] > 0)]
        inner = inner[gone[inner] & gone[inner - 1]]
        spans = np.bincount(np.searchsorted(offsets, np.concatenate([first, inner]), "right") - 1, minlength=batch.num_rows)
        size = np.diff(offsets)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(size),
                pa.array(size - np.diff(kept)),
                pa.array(spans[: batch.num_rows].astype(np.int64)),
                binary_array(data[~gone], kept),
            ],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """One row per document: ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the other bytes."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marks = texts.mapInArrow(_stretches("marks"), "mark long").groupBy("mark").count().where("count > 1")
    spans = texts.mapInArrow(
        _stretches("spans", member_table(marks, "mark")),
        "mark long, doc_id long, start long, width long, body long, place long",
    )
    spans = checkpointed(spans)
    bodies = spans.groupBy("mark", "body").agg(F.count(F.lit(1)).alias("copies"), F.min("place").alias("place"))
    bodies = checkpointed(bodies)
    mixed = bodies.groupBy("mark").count().where("count > 1").select("mark")
    borders = texts.mapInArrow(
        _stretches("texts", member_table(bodies.join(mixed, "mark"), "place")),
        "mark long, doc_id long, start long, width long, text binary",
    )
    sorted_out = borders.repartition("mark").sortWithinPartitions("mark").mapInArrow(
        _sort, "doc_id long, low long, high long"
    )
    # Saved first, so that no task holds the sorter's arrays and the lists of ranges at once.
    sorted_out = checkpointed(sorted_out)
    copied = spans.join(bodies.where("copies > 1").select("mark", "body"), ["mark", "body"], "left_semi").select(
        "doc_id", F.col("start").alias("low"), (F.col("start") + F.col("width") - 1 + LENGTH).alias("high")
    )
    ranges = copied.unionByName(sorted_out).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("at"))
    ranges = ranges.select("doc_id", F.col("at.low").alias("low"), F.col("at.high").alias("high"))
    ranges = checkpointed(ranges)
    # Only texts that lose bytes are shuffled to their ranges.
    touched = member_table(ranges.select(F.xxhash64("doc_id").alias("id")), "id")
    none = F.lit(None).cast("array<long>")
    whole = rows_in(texts, "doc_id", touched, inside=False).withColumns({"low": none, "high": none})
    parted = rows_in(texts, "doc_id", touched).join(ranges, "doc_id", "left")
    return parted.unionByName(whole).mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
