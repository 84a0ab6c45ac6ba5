"""Approximate nearest neighbours by multi-probe hashing with p-stable projections.

A table hashes a vector by a few random Gaussian projections, each cut into cells
of one width; near vectors tend to share the cell combination, their bucket. A query
looks into its own bucket and into those next to it, in the order in which they are
likely to hold a neighbour: a bucket costs the squared distances from the query's
projections to the cell borders that lie between. The order of the costs is worked
out once from their expected values. Candidates of all tables are compared with the
query by their exact distance.

Every vector is indexed. Buckets, their sizes and the parts of large ones are settled
on numbers alone; vectors are sent once for each table, and a query once for each part
that it visits. How many parts there are depends on shares of the table and not on its
size. A task keeps the queries of one part and lets its rows stream past in batches.

Defined results: vectors that are null, empty, zero or hold a null or non-finite
number take no part; vectors of different lengths are never compared; a query
never finds its own id; equal distances go by the smaller id; an empty table
gives no rows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import checkpointed


@dataclass(frozen=True)
class Probing:
    """Hash tables, their cell width in units of the typical vector length, and how many buckets of each a query visits.

    The defaults find at least nine of ten true neighbours even where vectors are
    spread evenly over the unit sphere in 64 dimensions, the hardest case. Vectors that
    form clusters allow more projections, which make a query visit fewer rows.

    ``shares``: a bucket with more than this part of a table's rows is split.
    ``block_queries``: how many queries one task may hold at a time.
    """

    tables: int = 4
    projections: int = 5
    width: float = 2.0
    probes: int = 32
    seed: int = 5
    shares: int = 64
    block_queries: int = 50_000

    @property
    def visits(self) -> int:
        """Buckets that a query visits in each table: no more than there are next to its own."""
        return min(self.probes, 3**self.projections)

    def planes(self, table: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Projections, their shifts, and the odd factors that join cell numbers to a bucket number."""
        rng = np.random.default_rng([self.seed, table, size])
        return (
            rng.normal(size=(size, self.projections)),
            rng.uniform(0, self.width, self.projections),
            rng.integers(1, 1 << 62, self.projections) | 1,
        )


#: How many distances a task works out at a time.
BLOCK = 2_000_000


def probe_order(projections: int, probes: int) -> np.ndarray:
    """Which borders each probe crosses, cheapest first, as a 0/1 matrix (probes x 2 * projections).

    Borders are numbered by distance from the query; border ``i`` and border
    ``2 * projections - 1 - i`` belong to one projection, so never both.
    """
    m = projections
    i = np.arange(1, m + 1)
    near = i * (i + 1) / (4 * (m + 1) * (m + 2))
    far = (1 - (2 * m + 1 - np.arange(m + 1, 2 * m + 1)) / (m + 1)) + (
        (2 * m + 1 - np.arange(m + 1, 2 * m + 1)) * (2 * m + 2 - np.arange(m + 1, 2 * m + 1))
    ) / (4 * (m + 1) * (m + 2))
    cost = np.concatenate([near, far])
    rows, heap = [np.zeros(2 * m, np.int64)], [(cost[0], (0,))]
    while heap and len(rows) < probes:
        total, borders = heapq.heappop(heap)
        last = borders[-1]
        if last + 1 < 2 * m:
            heapq.heappush(heap, (total - cost[last] + cost[last + 1], (*borders[:-1], last + 1)))
            heapq.heappush(heap, (total + cost[last + 1], (*borders, last + 1)))
        if not any(2 * m - 1 - b in borders for b in borders):
            rows.append(np.bincount(borders, minlength=2 * m))
    return np.stack(rows)


def _matrix(column: pa.Array, rows: np.ndarray, size: int) -> np.ndarray:
    """Vectors of one length as a matrix in double precision."""
    return np.asarray(column.take(pa.array(rows)).flatten(), np.float64).reshape(-1, size)


def _hashed(setup: Probing, probes: int):
    """Batches of (id, vector) to the same with ``size`` and ``buckets``, ``probes`` of each table in turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = probe_order(setup.projections, probes)
        for batch in batches:
            lengths = np.asarray(batch.column("vector").value_lengths())
            for size in np.unique(lengths):
                rows = np.flatnonzero(lengths == size)
                x = _matrix(batch.column("vector"), rows, size)
                buckets = []
                for table in range(setup.tables):
                    plane, shift, factor = setup.planes(table, int(size))
                    place = (x @ plane + shift) / setup.width
                    cell = np.floor(place)
                    down = place - cell
                    borders = np.argsort(np.concatenate([down, 1 - down], axis=1), axis=1, kind="stable")
                    step = np.where(borders < setup.projections, -1, 1) * factor[borders % setup.projections]
                    buckets.append((cell.astype(np.int64) * factor).sum(axis=1)[:, None] + step @ order.T)
                found = np.concatenate(buckets, axis=1)
                ends = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
                kept = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(np.full(len(rows), size, np.int32)), pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))],
                    names=["id", "vector", "size", "buckets"],
                )

    return run


class _Part:
    """The queries that visit one part of a bucket, and the ``k`` nearest rows seen so far."""

    def __init__(self, k: int) -> None:
        self.k, self.asked, self.queries = k, [], []
        self.who, self.ids, self.far = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def ask(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.asked.append(ids)
        self.queries.append(vectors)

    def compare(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Let rows stream past the queries, in blocks of a bounded number of distances."""
        if not self.asked:
            return
        if len(self.asked) > 1 or not len(self.who):
            self.asked, self.queries = [np.concatenate(self.asked)], [np.concatenate(self.queries)]
            self.limit = np.full(len(self.asked[0]), np.inf)
        step = max(1, BLOCK // len(self.asked[0]))
        for at in range(0, len(ids), step):
            self._block(ids[at : at + step], vectors[at : at + step])

    def _block(self, ids: np.ndarray, x: np.ndarray) -> None:
        asked, q = self.asked[0], self.queries[0]
        squares, lengths = (q * q).sum(axis=1), (x * x).sum(axis=1)
        about = squares[:, None] + lengths - 2 * (q @ x.T)
        about[asked[:, None] == ids] = np.inf
        limit = self.limit**2
        if len(ids) > self.k:
            limit = np.minimum(limit, np.partition(about, self.k - 1, axis=1)[:, self.k - 1])
        # The product rounds; what is near the limit is measured exactly.
        slack = 1e-12 * (squares + lengths.max())
        who, row = np.nonzero((about <= (limit + slack)[:, None]) & (about < np.inf))
        if not len(who):
            return
        far = np.concatenate(
            [np.sqrt(((x[row[i : i + 50_000]] - q[who[i : i + 50_000]]) ** 2).sum(axis=1)) for i in range(0, len(who), 50_000)]
        )
        who, ids, far = np.concatenate([self.who, who]), np.concatenate([self.ids, ids[row]]), np.concatenate([self.far, far])
        order = np.lexsort((ids, far, who))
        who, ids, far = who[order], ids[order], far[order]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        self.limit[who[place == self.k - 1]] = far[place == self.k - 1]
        self.who, self.ids, self.far = (c[place < self.k] for c in (who, ids, far))

    def found(self) -> pa.RecordBatch:
        asked = self.asked[0][self.who] if len(self.who) else self.who
        return pa.RecordBatch.from_arrays([pa.array(asked), pa.array(self.ids), pa.array(self.far)], ["query_id", "vec_id", "score"])


def _nearest(k: int):
    """Rows sorted by part, queries first, to the ``k`` nearest rows of each query within each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_part, part = None, _Part(k)
        for batch in batches:
            keys = np.stack([np.asarray(batch.column(c), np.int64) for c in ("size", "part", "is_row")], axis=1)
            starts = np.flatnonzero(np.r_[len(keys) > 0, (keys[1:] != keys[:-1]).any(axis=1)])
            for low, high in zip(starts, [*starts[1:], len(keys)], strict=True):
                size, name, is_row = keys[low]
                if (size, name) != open_part:
                    yield part.found()
                    open_part, part = (size, name), _Part(k)
                if is_row and not part.asked:
                    continue
                ids = np.asarray(batch.column("id"))[low:high]
                (part.compare if is_row else part.ask)(ids, _matrix(batch.column("vector"), np.arange(low, high), size))
        yield part.found()

    return run


def usable(vector: str):
    """True for vectors with a direction: no null or non-finite component, not all zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, setup: Probing = Probing(), id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for every row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean
    distance in double precision. See ``Probing`` for what bounds the search. Queries
    whose buckets hold fewer than ``k`` others are compared with every row.
    """
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    scale = vectors.where(usable(vector)).agg(F.sqrt(F.avg(squares))).first()[0] or 1.0
    scaled = replace(setup, width=setup.width * scale)
    found = checkpointed(_search(vectors, queries, k, scaled, id, vector))
    done = found.where(F.col("rank") == k).select(F.col("query_id").alias(id))
    rest = checkpointed(queries.where(usable(vector)).select(id, vector).join(done, id, "left_anti"))
    if rest.isEmpty():
        return found
    # One cell that holds everything.
    whole = replace(setup, tables=1, projections=1, width=1e9 * scale, probes=1)
    return found.join(done.withColumnRenamed(id, "query_id"), "query_id", "left_semi").unionByName(
        _search(vectors, rest, k, whole, id, vector)
    )


def spread(vectors: DataFrame, queries: DataFrame, k: int, setup: Probing) -> DataFrame:
    """Rows and queries (``id``, ``vector``) with the parts of buckets where they meet.

    Returns ``size``, ``part``, ``is_row``, ``id`` and ``vector``. Of equal vectors only those
    with the ``k + 1`` smallest ids can be among the nearest of any query, so others are left out.
    """
    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    rows = vectors.withColumn("place", F.dense_rank().over(same)).where(F.col("place") <= k + 1).drop("place")
    schema = f"id long, vector {vectors.schema['vector'].dataType.simpleString()}, size int, buckets array<long>"
    index = checkpointed(rows.mapInArrow(_hashed(setup, 1), schema))
    probes = queries.mapInArrow(_hashed(setup, setup.visits), schema)

    # Fewer than tables * shares buckets are that large, so their list is small.
    most = index.count() // setup.shares + 1
    sizes = index.select("size", F.posexplode("buckets").alias("hash_table", "bucket"))
    large = sizes.groupBy("size", "hash_table", "bucket").count().where(F.col("count") > most)
    large = F.broadcast(large.withColumn("parts", F.ceil(F.col("count") / most)).drop("count"))

    blocks = 1 + queries.count() // setup.block_queries
    parts, every_block = F.coalesce("parts", F.lit(1).cast("long")), F.sequence(F.lit(0), F.lit(blocks - 1))
    index = index.select("id", "vector", "size", F.posexplode("buckets").alias("hash_table", "bucket"))
    index = index.join(large, ["size", "hash_table", "bucket"], "left").withColumn("piece", F.pmod(F.xxhash64("id"), parts))
    index = index.withColumn("block", F.explode(every_block)).withColumn("is_row", F.lit(1))
    probes = probes.select("id", "vector", "size", F.posexplode("buckets").alias("probe", "bucket"))
    probes = probes.withColumn("hash_table", F.floor(F.col("probe") / F.lit(setup.visits)).cast("int"))
    probes = probes.join(large, ["size", "hash_table", "bucket"], "left")
    probes = probes.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    probes = probes.withColumn("block", F.pmod(F.hash("id"), F.lit(blocks))).withColumn("is_row", F.lit(0))
    part = F.xxhash64("hash_table", "bucket", "piece", F.col("block").cast("long")).alias("part")
    return probes.select("size", part, "is_row", "id", "vector").unionByName(index.select("size", part, "is_row", "id", "vector"))


def _search(vectors: DataFrame, queries: DataFrame, k: int, setup: Probing, id: str, vector: str) -> DataFrame:
    """The nearest rows in the buckets that ``setup`` lets each query visit."""
    pick = [F.col(id).cast("long").alias("id"), F.col(vector).alias("vector")]
    met = spread(vectors.where(usable(vector)).select(pick), queries.where(usable(vector)).select(pick), k, setup)
    met = met.repartition("size", "part").sortWithinPartitions("size", "part", "is_row")
    found = met.mapInArrow(_nearest(k), "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
