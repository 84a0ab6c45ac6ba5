"""A hash tree over a dataset, so that anyone can check a single document against one short root.

Every document is a leaf. The leaves of a language, in the order of their ids, form a tree of their own: every two
neighbours are hashed into their parent, and a last one without a neighbour alone. The languages' roots form the
leaves of a top tree in the same way, whose root stands for the whole dataset. A proof is the list of the
hashes beside a leaf's way up; with it, the leaf gives the root again.

Proofs are made for whole blocks of leaves at once (an octopus multiproof). A block works out which hashes
its leaves need and can't derive from each other, fetches each of them once, hashes the part of the tree that the
leaves share, and cuts the single proofs from that. So what is fetched follows the number of blocks, not of leaves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.session import broadcast_if_small, checkpointed

#: Leaves of a block are those that share a node so many levels up.
BLOCK_LEVELS = 10
#: Largest table of languages that is broadcast.
MAX_BROADCAST_TREES = 100_000
_OUT_ROWS = 20_000


def record_digest(*fields: Column) -> Column:
    """SHA-256 (as 32 bytes) of a record's fields, each written as ``length:value`` in UTF-8, or ``-`` when null."""
    text = [f.cast("string") for f in fields]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in text]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def _parent(*children: bytes) -> bytes:
    return sha256("".join(c.hex() for c in children).encode()).digest()


def _width(size: int, level: int) -> int:
    """Number of nodes on a level of a tree with ``size`` leaves."""
    return -(-size >> level)


def _beside(i: int, size: int, level: int) -> int | None:
    """The node hashed together with node ``i``, if there is one."""
    return i ^ 1 if i ^ 1 < _width(size, level) else None


def _each_block(rows: DataFrame, schema: T.StructType | str, work: Callable[[list[dict]], Iterator[tuple]]) -> DataFrame:
    """``work`` on the rows of every block of every tree; it gives result rows."""
    names = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types, out, block, key = None, [], [], None

        def full(least: int) -> Iterator[pa.RecordBatch]:
            if len(out) > least:
                columns = [pa.array(c) if t is None else pa.array(c, t) for c, t in zip(zip(*out), types or [None] * len(names))]
                out.clear()
                yield pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            if "carried" in batch.schema.names and types is None:
                types = [batch.schema.field(n).type if n == "carried" else None for n in names]
            for row in batch.to_pylist():
                if (row["tree"], row["block"]) != key:
                    out += work(block) if block else ()
                    yield from full(_OUT_ROWS)
                    block, key = [], (row["tree"], row["block"])
                block.append(row)
        out += work(block) if block else ()
        yield from full(0)

    dealt = rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "idx")
    return dealt.mapInArrow(run, schema)


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("idx", BLOCK_LEVELS))


def _grow(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves``: ``tree, level, idx, size`` (nodes on that level) and ``digest``.

    Blocks of leaves are hashed up to their common node, then blocks of these, until every tree has one.
    """
    levels = [leaves.select("tree", F.lit(0).alias("level"), "idx", "size", "digest")]
    widest = leaves.agg(F.max("size")).first()[0] or 0
    while widest > 1:
        below = _in_blocks(levels[-1].where((F.col("level") % BLOCK_LEVELS == 0) & (F.col("size") > 1)))

        def work(block: list[dict]) -> Iterator[tuple]:
            tree, level, at, size = (block[0][c] for c in ("tree", "level", "idx", "size"))
            digests = [row["digest"] for row in block]
            for _ in range(BLOCK_LEVELS):
                if size > 1:
                    digests = [_parent(*digests[i : i + 2]) for i in range(0, len(digests), 2)]
                    level, at, size = level + 1, at >> 1, _width(size, 1)
                    yield from ((tree, level, at + i, size, d) for i, d in enumerate(digests))

        levels.append(checkpointed(_each_block(below, "tree long, level long, idx long, size long, digest binary", work)))
        levels[-1] = levels[-1].withColumn("level", F.col("level").cast("int"))
        widest = _width(widest, BLOCK_LEVELS)
    return reduce(DataFrame.unionByName, levels)


def _prove(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """``leaves`` (any of a tree's, with ``tree, idx, size, digest, carried``) with ``proof``: the hashes beside their ways up."""

    def missing(block: list[dict]) -> Iterator[tuple]:
        tree, number, size = (block[0][c] for c in ("tree", "block", "size"))
        known = {row["idx"] for row in block}
        for level in range((size - 1).bit_length()):
            for i in known:
                other = _beside(i, size, level)
                if other is not None and other not in known:
                    yield tree, number, level, other
            known = {i >> 1 for i in known}

    def expand(block: list[dict]) -> Iterator[tuple]:
        have = {(row["level"], row["idx"]): row["digest"] for row in block}
        wanted = [row for row in block if row["carried"] is not None]
        size = wanted[0]["size"]
        height = (size - 1).bit_length()
        known = {row["idx"] for row in wanted}
        for level in range(height):
            for i in known:
                if (level + 1, i >> 1) not in have:
                    pair = sorted(x for x in (i, _beside(i, size, level)) if x is not None)
                    have[level + 1, i >> 1] = _parent(*[have[level, x] for x in pair])
            known = {i >> 1 for i in known}
        for row in wanted:
            i, proof = row["idx"], []
            for level in range(height):
                other = _beside(i >> level, size, level)
                proof += [have[level, other]] if other is not None else []
            yield row["tree"], row["idx"], size, row["carried"], b"".join(proof)

    own = _in_blocks(leaves)
    needed = _each_block(own.select("tree", "block", "idx", "size"), "tree long, block long, level long, idx long", missing)
    fetched = needed.join(nodes.select("tree", F.col("level").cast("long").alias("level"), "idx", "digest"), ["tree", "level", "idx"])
    columns = ["tree", "block", "level", "idx", "size", "digest"]
    both = own.withColumn("level", F.lit(0).cast("long")).select(*columns, "carried").unionByName(
        fetched.withColumn("size", F.lit(None).cast("long")).select(*columns), allowMissingColumns=True)
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("tree", "idx", "size")])
    schema = schema.add(leaves.schema["carried"]).add("proof", T.BinaryType())
    return _each_block(both, schema, expand)


def _numbered(rows: DataFrame, *keys: Column) -> DataFrame:
    """``rows`` with ``place``, their number from 0 in the order of ``keys``, without sorting them all in one task."""
    low = (1 << 33) - 1  # Spark's ids hold the partition above 33 bits and the row in it below
    row = checkpointed(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_id", F.monotonically_increasing_id()))
    row = row.withColumn("_part", F.shiftright("_id", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = row.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    parts = parts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    placed = row.join(F.broadcast(parts), "_part")  # one row per partition
    return placed.withColumn("place", F.col("_before") + F.col("_id").bitwiseAND(F.lit(low))).drop("_id", "_part", "_before")


def dataset_proofs(docs: DataFrame, *carry: str) -> DataFrame:
    """A proof for every document that it belongs to the dataset.

    Returns ``doc_id, leaf, subroot, root, proof`` (hashes as bytes; the proof holds one after the other, from the
    leaf up), the leaf's place ``idx`` among the ``size`` of its language and the language's place ``tree`` among
    the ``trees``, and the columns named in ``carry``. Each row of ``docs`` is a leaf, repeated rows and ids
    too; a null language is one of its own and comes first. The columns ``doc_id, source, lang, n_chars, text`` count,
    others don't. An empty table has no proofs and no root.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    leaves = docs.select(F.struct("doc_id", record_digest(*fields).alias("leaf"), *carry).alias("carried"), F.col("lang").alias("of"))
    order = (F.col("of").asc_nulls_first(), F.col("carried.doc_id").asc_nulls_first(), F.col("carried.leaf"))
    leaves = _numbered(checkpointed(leaves), *order)
    trees = leaves.groupBy("of").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    trees = checkpointed(_numbered(trees, F.col("of").asc_nulls_first()).withColumnRenamed("place", "tree"))
    by_tree = broadcast_if_small(trees.withColumnRenamed("of", "_of"), MAX_BROADCAST_TREES)
    leaves = checkpointed(leaves.join(by_tree, F.col("of").eqNullSafe(F.col("_of"))).select(
        "tree", (F.col("place") - F.col("first")).alias("idx"), "size", F.col("carried.leaf").alias("digest"), "carried"))

    nodes = _grow(leaves)
    subroots = nodes.where("size = 1").select("tree", "digest")
    n = trees.count()
    top = checkpointed(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("idx"), F.lit(n).cast("long").alias("size"),
                                       "digest", F.struct(F.col("digest").alias("subroot")).alias("carried")))
    top_nodes = _grow(top)
    root = top_nodes.where("size = 1").select("digest").first()
    upper = _prove(top, top_nodes).select(F.col("idx").alias("tree"), F.col("carried.subroot").alias("subroot"), F.col("proof").alias("upper"))
    upper = broadcast_if_small(upper, MAX_BROADCAST_TREES)
    proven = _prove(leaves, nodes).join(upper, "tree")
    return proven.select("carried.*", "subroot", F.lit(bytes(root[0]) if root else None).cast("binary").alias("root"),
                         F.concat("proof", "upper").alias("proof"), "idx", "size", "tree", F.lit(n).cast("long").alias("trees"))


def fold(leaf: bytes, proof: bytes, places: list[tuple[int, int]]) -> bytes:
    """The root that a leaf and its proof give; ``places`` lists the node's place and the number of leaves, tree by tree."""
    at = 0
    for i, size in places:
        for level in range((size - 1).bit_length()):
            if _beside(i, size, level) is None:
                leaf = _parent(leaf)
            else:
                other, at = proof[at : at + 32], at + 32
                leaf = _parent(other, leaf) if i & 1 else _parent(leaf, other)
            i >>= 1
    return leaf


def folded_roots(proofs: DataFrame, leaf: str = "leaf") -> DataFrame:
    """``proofs`` with ``folded_root``, worked out from the digests in column ``leaf`` and the proofs alone."""
    schema = T.StructType([*proofs.schema.fields, T.StructField("folded_root", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in (leaf, "proof", "idx", "size", "tree", "trees")]
            roots = [fold(own, proof, [(i, size), (tree, trees)]) for own, proof, i, size, tree, trees in zip(*columns)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(roots, pa.binary())], [*batch.schema.names, "folded_root"])

    return proofs.mapInArrow(run, schema)
