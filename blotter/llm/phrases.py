"""Remove passages that earlier documents already hold, located by phrase automata.

A passage is ``WINDOW`` consecutive words. One run of words in each is marked by its
smallest hash, so all copies of a passage carry the same mark. Marks that several documents
share confirm where passages may recur. The text around these marks is dealt to shards by mark.
Each shard compiles an Aho-Corasick automaton of the passages that recur in different surroundings,
streams the text that holds them through it, and learns for every place the first document with
that passage. Every text of the corpus that can hold such a passage thus meets the one automaton
that knows it, so the work grows with the text and not with text times automata.

Equal stretches of text are sent once, with their first document, however many copies there are.

Defined results: a null text has no words; a passage repeated only within one document stays;
``doc_id`` orders documents; rows that repeat a ``doc_id`` are judged as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    PLAIN_WORDS,
    Words,
    binary_array,
    blocks,
    cover,
    gather,
    gram_hashes,
    hashes_between,
    prefix_sums,
    spans_by_row,
    winnow,
)
from blotter.llm.members import may_contain, member_table, rows_in
from blotter.session import checkpointed

WINDOW = 13
MARKED = 5
#: Stretches of text per automaton.
SHARD_ROWS = 5_000


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The marks of all texts."""
    for batch in blocks(batches):
        words = Words(batch.column("text"), PLAIN_WORDS)
        grams = gram_hashes(words.hashes(), MARKED)
        at, _, _ = winnow(grams, words.row, MARKED, WINDOW - MARKED + 1)
        yield pa.RecordBatch.from_arrays([pa.array(grams[at].view(np.int64))], names=["mark"])


def _stretches(recurring, with_text: bool):
    """The stretches of text whose passages chose a recurring mark: mark, hash of the words, document, first word (and text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = Words(batch.column("text"), PLAIN_WORDS)
            hashes = words.hashes()
            grams = gram_hashes(hashes, MARKED)
            at, low, high = winnow(grams, words.row, MARKED, WINDOW - MARKED + 1)
            keep = may_contain(recurring.value, grams[at])
            at, low, high = at[keep], low[keep], high[keep]
            row = words.row[at]
            columns = [
                pa.array(grams[at].view(np.int64)),
                pa.array(hashes_between(prefix_sums(hashes), low, high + WINDOW).view(np.int64)),
                batch.column("doc_id").take(pa.array(row)),
                pa.array((low - words.first[row]).astype(np.int32)),
            ]
            if with_text:
                columns.append(binary_array(*gather(words.data, words.start[low], words.end[high + WINDOW - 1])))
            yield pa.RecordBatch.from_arrays(columns, names=["mark", "body", "doc_id", "start", "text"][: len(columns)])

    return run


def locate(texts: pa.Array, first: np.ndarray, last: np.ndarray) -> pa.ListArray:
    """For every passage of every text, the first document that has it, if more than one has.

    ``first`` and ``last`` are the smallest and largest document that hold each text. A passage that stands in
    one place of one text has the text's first document. Only the passages that stand in several places are compiled
    into the automaton, and only the texts that hold one of them stream through it.
    """
    words = Words(texts, PLAIN_WORDS)
    hashes = words.hashes()
    grams = gram_hashes(hashes, WINDOW)
    starts = np.flatnonzero(words.row[: len(grams)] == words.row[WINDOW - 1 : WINDOW - 1 + len(grams)])
    owner = words.row[starts]
    order = np.argsort(grams[starts])
    passage = grams[starts[order]]
    groups = np.flatnonzero(np.concatenate(([True], passage[1:] != passage[:-1])))
    low = np.minimum.reduceat(first[owner[order]], groups)
    recurs = low < np.maximum.reduceat(last[owner[order]], groups)
    places = np.diff(np.append(groups, len(order)))
    found, known = np.full(len(starts), -1), np.zeros(len(starts), bool)
    alone = recurs & (places == 1)
    found[order[groups[alone]]], known[order[groups[alone]]] = low[alone], True

    spread = recurs & (places > 1)
    if spread.any():
        streamed = np.zeros(len(texts), bool)
        streamed[owner[order[np.repeat(spread, places)]]] = True
        at = np.flatnonzero(streamed[words.row])
        # Words become numbers for the automaton; 0 stands between texts.
        _, number = np.unique(hashes[at], return_inverse=True)
        between = np.flatnonzero(np.diff(words.row[at])) + 1
        stream, word = np.insert(number + 1, between, 0), np.insert(at, between, -1)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        begin = np.searchsorted(at, starts[order[groups[spread]]])
        keys = (number[begin[:, None] + np.arange(WINDOW)] + 1).tolist()
        for document, key in zip(low[spread].tolist(), keys, strict=True):
            automaton.add_word(tuple(key), document)
        automaton.make_automaton()
        hits = np.array(list(automaton.iter(tuple(stream.tolist()))), np.int64)
        hit = np.searchsorted(starts, word[hits[:, 0] - WINDOW + 1])
        found[hit], known[hit] = hits[:, 1], True
    offsets = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(texts)))))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found, mask=~known))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One automaton after another over rows sorted by mark; rows of one mark stay together."""
    def shard(rows: pa.Table) -> pa.RecordBatch:
        found = locate(rows["text"].combine_chunks(), np.asarray(rows["first"]), np.asarray(rows["last"]))
        return pa.RecordBatch.from_arrays(
            [rows["mark"].combine_chunks(), rows["body"].combine_chunks(), found], names=["mark", "body", "firsts"]
        )

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= SHARD_ROWS:
            rows = pa.Table.from_batches(held)
            marks = np.asarray(rows["mark"])
            cut = int(np.searchsorted(marks, marks[-1]))
            if cut:
                yield shard(rows.slice(0, cut))
                held = rows.slice(cut).to_batches()
    if held:
        yield shard(pa.Table.from_batches(held))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of the passages that ``starts`` and ``bits`` name."""
    for batch in blocks(batches):
        words = Words(batch.column("text"), PLAIN_WORDS)
        starts, row = spans_by_row(batch.column("starts"))
        bits, _ = spans_by_row(batch.column("bits"))
        place, ahead = np.nonzero(bits[:, None] >> np.arange(WINDOW - MARKED + 1) & 1)
        starts = starts[place] + words.first[row[place]] + ahead
        kept = np.flatnonzero(~cover(starts, starts + WINDOW, len(words.start)))
        rows = words.row[kept]
        # One space after each word but the last of its text.
        data, offsets = gather(np.append(words.data, np.uint8(0x20)), words.start[kept], words.end[kept] + 1)
        data[offsets[1:] - 1] = 0x20
        count = np.bincount(rows, minlength=batch.num_rows)
        last = np.cumsum(count)[count > 0] - 1
        sizes = np.diff(offsets[np.concatenate(([0], np.cumsum(count)))]) - (count > 0)
        data = np.delete(data, offsets[1:][last] - 1)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(words.count.astype(np.int64)),
                pa.array((words.count - count).astype(np.int64)),
                binary_array(data, np.concatenate(([0], np.cumsum(sizes))), pa.string()),
            ],
            names=["doc_id", "n_words", "n_removed", "kept"],
        )


def remove_recurring_passages(docs: DataFrame) -> DataFrame:
    """One row per document: ``n_words``, ``n_removed``, and ``kept``, its other words joined by one space."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marks = texts.mapInArrow(_marks, "mark long").groupBy("mark").count()
    recurring = member_table(marks.where("count > 1"), "mark")
    light = "mark long, body long, doc_id long, start int"
    bodies = texts.mapInArrow(_stretches(recurring, True), f"{light}, text binary").groupBy("mark", "body")
    bodies = bodies.agg(F.any_value("text").alias("text"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shards = bodies.repartition("mark").sortWithinPartitions("mark")
    firsts = shards.mapInArrow(_search, "mark long, body long, firsts array<long>")
    firsts = firsts.where(F.exists("firsts", lambda f: f.isNotNull()))
    places = texts.mapInArrow(_stretches(recurring, False), light).join(firsts, ["mark", "body"])
    # Bit i: the passage that starts i words on stands in an earlier document.
    bits = F.transform("firsts", lambda f, i: F.when(f < F.col("doc_id"), F.pow(F.lit(2.0), i)).otherwise(0.0))
    earlier = F.aggregate(bits, F.lit(0.0), lambda total, bit: total + bit).cast("int")
    places = places.select("doc_id", "start", earlier.alias("bits")).where("bits > 0").groupBy("doc_id")
    places = places.agg(F.collect_list(F.struct("start", "bits")).alias("at"))
    places = checkpointed(places.select("doc_id", F.col("at.start").alias("starts"), F.col("at.bits").alias("bits")))
    # Only texts that lose words are shuffled to their places.
    touched = member_table(places.select(F.xxhash64("doc_id").alias("id")), "id")
    none = F.lit(None).cast("array<int>")
    whole = rows_in(texts, "doc_id", touched, inside=False).withColumns({"starts": none, "bits": none})
    parted = rows_in(texts, "doc_id", touched).join(places, "doc_id", "left")
    return parted.unionByName(whole).mapInArrow(
        _remove, "doc_id long, n_words long, n_removed long, kept string"
    )
