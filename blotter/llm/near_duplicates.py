"""Group near-duplicate documents by BagMinHash signatures.

A document is the bag of its runs of ``SHINGLE`` words, with how often each occurs. Two
documents are near duplicates when their bags overlap by ``SIMILARITY`` or more (sum of
the smaller counts over sum of the larger), and classes are what such links connect.

Every run emits a Poisson process of points for each level of its count; levels are grouped
into blocks that double in size, and a point of a partly filled block counts only if its
level is reached. Each point falls on a random register of the signature, which keeps its
earliest point. Two signatures agree in a register with a probability equal to the overlap. Runs
stop emitting once their next point would be too late for every register.

Registers are joined to bands, and documents with a common band may be near duplicates. A
pair is verified on the whole texts if its signatures agree well enough. Comparing all
with all would take the square of a group's size, so classes grow in three steps: each
document is compared with the first of its bands, then with a few neighbours in an order that
differs by band, and at last with all documents that share a band and are still in another class.
By then a large group is one class, so few pairs are left and no link between classes is missed.

Defined results: a text without words is a class of its own; a text of fewer than ``SHINGLE`` words
is one run; documents with the same words are one text with several copies; rows that
repeat a ``doc_id`` are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.arrays import PLAIN_WORDS, Words, blocks, gram_hashes, hashes_between, mix, prefix_sums
from blotter.llm.components import components
from blotter.llm.members import member_table, rows_in
from blotter.session import checkpointed

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 4
#: Neighbours within a band that a document is compared with, and rows of a band ordered together.
NEIGHBOURS, BLOCK_ROWS = 3, 20_000
#: Documents of a band that are compared at a time with as many others.
TILE_ROWS = 500
#: Pairs whose signatures agree in fewer registers are five standard errors below ``SIMILARITY``.
AGREEMENT = SIMILARITY - 5 * (SIMILARITY * (1 - SIMILARITY) / (BANDS * ROWS)) ** 0.5

_STEP = np.uint64(0x9E3779B97F4A7C15)


def bags(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word runs of each text: text, hash and count, sorted by text and hash."""
    hashes = words.hashes()
    grams = gram_hashes(hashes, SHINGLE)
    inside = words.row[: len(grams)] == words.row[SHINGLE - 1 : SHINGLE - 1 + len(grams)]
    short = np.flatnonzero((words.count > 0) & (words.count < SHINGLE))
    whole = hashes_between(prefix_sums(hashes), words.first[short], words.first[short + 1])
    row = np.concatenate([words.row[: len(grams)][inside], short])
    grams = np.concatenate([grams[inside], whole])
    order = np.lexsort((grams, row))
    row, grams = row[order], grams[order]
    new = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (grams[1:] != grams[:-1])))[: len(row)])
    return row[new], grams[new], np.diff(np.append(new, len(row)))


def bag_min_hash(row: np.ndarray, element: np.ndarray, weight: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """Signatures of ``size`` registers for weighted sets given as (set, element, integer weight)."""
    register = np.full(n_rows * size, np.inf)
    # Block 0 is level 1; block j holds the levels above 2**(j-1) up to 2**j.
    blocks_of = 1 + np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64)
    item = np.repeat(np.arange(len(row)), blocks_of)
    block = np.arange(len(item)) - np.repeat(np.cumsum(blocks_of) - blocks_of, blocks_of)
    rate = np.where(block == 0, 1, 1 << np.maximum(block - 1, 0))
    state = mix(element[item] + block.astype(np.uint64) * _STEP)
    owner, reach = row[item], weight[item]
    base = np.where(block == 0, 0, rate)
    time = np.zeros(len(item))
    while len(time):
        state = mix(state + _STEP)
        uniform = ((state >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)
        time = time - np.log(uniform) / rate
        other = mix(state ^ _STEP)
        level = base + 1 + ((other >> np.uint64(32)) % rate.astype(np.uint64)).astype(np.int64)
        place = owner * size + ((other & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
        counts = level <= reach
        np.minimum.at(register, place[counts], time[counts])
        latest = register.reshape(n_rows, size).max(axis=1)
        going = time < latest[owner]
        time, state, owner, reach, rate, base = (x[going] for x in (time, state, owner, reach, rate, base))
    return register.reshape(n_rows, size)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with words as (doc_id, text_hash, registers): registers cut to 32 bits."""
    for batch in blocks(batches):
        words = Words(batch.column("text"), PLAIN_WORDS)
        row, element, weight = bags(words)
        full = np.flatnonzero(words.count)
        if not len(full):
            continue
        number = np.searchsorted(full, row)
        times = bag_min_hash(number, element, weight, len(full), BANDS * ROWS)
        registers = (mix(times.view(np.uint64)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
        text = hashes_between(prefix_sums(words.hashes()), words.first[full], words.first[full + 1])
        offsets = np.arange(0, registers.size + 1, BANDS * ROWS, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(full)),
                pa.array(text.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(registers.ravel())),
            ],
            names=["doc_id", "text_hash", "registers"],
        )


def overlap(a: pa.Array, b: pa.Array) -> np.ndarray:
    """The overlap of the bags of each pair of texts."""
    n = len(a)
    sides = [bags(Words(x, PLAIN_WORDS)) for x in (a, b)]
    row, element, weight = (np.concatenate(x) for x in zip(*sides, strict=True))
    order = np.lexsort((element, row))
    row, element, weight = row[order], element[order], weight[order]
    both = np.flatnonzero((row[1:] == row[:-1]) & (element[1:] == element[:-1]))
    shared = np.bincount(row[both], np.minimum(weight[both], weight[both + 1]), minlength=n)
    return shared / np.maximum(np.bincount(row, weight, minlength=n) - shared, 1)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text_a"):
        near = pa.array(overlap(batch.column("text_a"), batch.column("text_b")) >= SIMILARITY)
        yield batch.select(["a", "b"]).filter(near)


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole texts overlap enough. Only texts of paired documents are shuffled."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(F.xxhash64("id").alias("id"))
    texts = rows_in(texts, "doc_id", member_table(ids, "id"))
    side = lambda name: texts.groupBy(F.col("doc_id").alias(name)).agg(F.max("text").alias(f"text_{name}"))
    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").mapInArrow(_verify, "a long, b long")


def band_rows(signatures: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id``, ``number`` and ``band`` for every band of every signature."""
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.slice("registers", i * ROWS + 1, F.lit(ROWS)))
    )
    return signatures.select("doc_id", "class_id", F.posexplode(bands).alias("number", "band"))


def _near_in_tile(rows: pa.Table) -> pa.Table:
    """Near duplicates of different classes between the outer and the inner documents of one tile."""
    rows = rows.combine_chunks()
    doc, owner, number = (np.asarray(rows[c]) for c in ("doc_id", "class_id", "number"))
    outer, largest = (np.asarray(rows[c]) for c in ("outer", "largest"))
    registers = np.asarray(rows["registers"].combine_chunks().flatten()).reshape(-1, BANDS * ROWS)
    inner = np.flatnonzero(~outer)
    pairs = []
    for i in np.flatnonzero(outer):
        equal = registers[inner] == registers[i]
        # Two documents outside the largest class meet twice, and any pair in each of its common bands.
        once = (largest[inner] | (doc[inner] < doc[i])) & (owner[inner] != owner[i])
        once &= equal.reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1) == number[i]
        others = inner[once & (equal.mean(axis=1) >= AGREEMENT)]
        pairs.append(np.stack([np.full(len(others), i), others]))
    a, b = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.int64)
    used, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    bag = [bags(Words(part.column("text"), PLAIN_WORDS)) for part in blocks(rows.select(["text"]).take(used).to_batches())]
    near = np.zeros(len(a), bool)
    if bag:
        starts = np.concatenate([[0], np.cumsum([len(np.unique(row)) for row, _, _ in bag])])
        row = np.concatenate([row + start for (row, _, _), start in zip(bag, starts, strict=False)])
        kinds, element = np.unique(np.concatenate([x for _, x, _ in bag]), return_inverse=True)
        weight = np.concatenate([x for _, _, x in bag])
        first = np.searchsorted(row, np.arange(len(used) + 1))
        total = np.add.reduceat(weight, first[:-1])
        own = np.zeros(len(kinds), np.int64)
        left, right = place[: len(a)], place[len(a) :]
        for i in np.unique(left):
            mine = slice(first[i], first[i + 1])
            own[element[mine]] = weight[mine]
            for pair in np.flatnonzero(left == i):
                other = slice(first[right[pair]], first[right[pair] + 1])
                shared = np.minimum(own[element[other]], weight[other]).sum()
                near[pair] = shared >= SIMILARITY * (total[i] + total[right[pair]] - shared)
            own[element[mine]] = 0
    ends = doc[a[near]], doc[b[near]]
    return pa.table({"a": np.minimum(*ends), "b": np.maximum(*ends)})


def links_between_classes(signatures: DataFrame, texts: DataFrame) -> DataFrame:
    """All near duplicates ``a`` < ``b`` of different ``class_id`` whose first common band has over ``NEIGHBOURS`` + 1 documents.

    The documents outside the largest class of a band are compared with all of the band. Both
    are dealt to tiles of about ``TILE_ROWS`` each, so a frequent band is the work of many tasks.
    Smaller bands have no pair that ``band_pairs`` leaves out.
    """
    rows = band_rows(signatures)
    sizes = rows.groupBy("band", "class_id").agg(F.count(F.lit(1)).alias("n")).groupBy("band")
    sizes = sizes.agg(F.sum("n").alias("all"), F.max(F.struct("n", "class_id")).alias("top"))
    sizes = sizes.where((F.col("all") > F.col("top.n")) & (F.col("all") > NEIGHBOURS + 1))
    largest = F.col("class_id") == F.col("top.class_id")
    inner_tiles, outer_tiles = F.ceil(F.col("all") / TILE_ROWS), F.ceil((F.col("all") - F.col("top.n")) / TILE_ROWS)
    upto = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    own = lambda n: F.pmod(F.xxhash64("doc_id"), n)
    tile = lambda x, y, outer: F.struct(x.alias("x"), y.alias("y"), F.lit(outer).alias("outer"))
    inner = F.transform(upto(outer_tiles), lambda y: tile(own(inner_tiles), y, False))
    outer = F.transform(upto(inner_tiles), lambda x: tile(x, own(outer_tiles), True))
    tiles = F.when(largest, inner).otherwise(F.concat(inner, outer))
    rows = rows.join(sizes, "band").select("doc_id", "class_id", "number", "band", largest.alias("largest"), F.inline(tiles))
    rows = checkpointed(rows)
    texts = rows_in(texts, "doc_id", member_table(rows.select(F.xxhash64("doc_id").alias("id")), "id"))
    texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    rows = rows.join(signatures.select("doc_id", "registers").join(texts, "doc_id"), "doc_id")
    return rows.groupBy("band", "x", "y").applyInArrow(_near_in_tile, "a long, b long")


def band_pairs(signatures: DataFrame, neighbours: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of different ``class_id`` with a common band whose signatures agree well enough, and that agreement.

    Each document meets the first of its band and ``neighbours`` others.
    """
    own = F.struct("doc_id", "class_id")
    rows = band_rows(signatures)
    shared = rows.groupBy("band").agg(F.min(own).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    rows, others = rows.join(shared, "band"), ["first"]
    if neighbours:
        part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / BLOCK_ROWS))
        order = Window.partitionBy("band", part).orderBy(F.xxhash64("doc_id", "band"), "doc_id")
        others += [F.lag(own, i).over(order) for i in range(1, neighbours + 1)]
    rows = rows.select("doc_id", "class_id", F.array(*others).alias("others"))
    apart = F.filter("others", lambda other: other["class_id"] != F.col("class_id"))
    pairs = rows.select("doc_id", F.explode(F.transform(apart, lambda other: other["doc_id"])).alias("other"))
    pairs = pairs.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b"))
    side = lambda name: signatures.select(F.col("doc_id").alias(name), F.col("registers").alias(f"registers_{name}"))
    pairs = pairs.distinct().join(side("a"), "a").join(side("b"), "b")
    same = F.filter(F.zip_with("registers_a", "registers_b", lambda x, y: x == y), lambda equal: equal)
    return pairs.select("a", "b", (F.size(same) / (BANDS * ROWS)).alias("agree")).where(F.col("agree") >= AGREEMENT)


def classed(firsts: DataFrame, links: DataFrame) -> DataFrame:
    """``firsts`` with ``class_id``, the smallest document that ``links`` connect each with."""
    found = components(links)
    rows = firsts.drop("class_id").join(found, F.col("doc_id") == F.col("id"), "left")
    return checkpointed(rows.withColumn("class_id", F.coalesce("component", "doc_id")).drop("id", "component"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest ``doc_id`` of its class, for every document."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = checkpointed(
        texts.mapInArrow(_signatures, "doc_id long, text_hash long, registers array<int>").withColumn(
            "signature_hash", F.xxhash64("registers")
        )
    )
    # The words and the signature hashed apart tell different texts from copies.
    text = ["text_hash", "signature_hash"]
    firsts = signatures.groupBy(text).agg(F.min("doc_id").alias("doc_id"), F.any_value("registers").alias("registers"))
    firsts = checkpointed(firsts)
    # The closest first document of a band settles most classes.
    pairs = band_pairs(firsts.withColumn("class_id", F.col("doc_id")), 0)
    tried = checkpointed(pairs.groupBy("b").agg(F.max_by("a", F.struct("agree", -F.col("a"))).alias("a")).select("a", "b"))
    links = checkpointed(verified(tried, texts))
    firsts = classed(firsts, links)
    pairs = checkpointed(band_pairs(firsts, NEIGHBOURS).select("a", "b").join(tried, ["a", "b"], "left_anti"))
    for more in (lambda: verified(pairs, texts), lambda: links_between_classes(firsts, texts)):
        found = checkpointed(more())
        if not found.isEmpty():
            links = links.unionByName(found)
            firsts = classed(firsts, links)
    members = signatures.select("doc_id", *text).join(firsts.select(*text, "class_id"), text)
    members = members.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    return texts.select("doc_id").join(members, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
