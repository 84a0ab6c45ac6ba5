"""A set of hashes in a bit table of fixed size, to skip rows before they are shuffled.

The table never grows with the data. It has no false negatives, so nothing is lost
by asking it; when it fills up, more rows pass than need to, and the exact join or
grouping that follows drops them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2**27 bits are 16 MB.
BITS = 27
PIECES = 6


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces: dict[int, np.ndarray] = {}
    for batch in batches:
        places = np.asarray(batch.column("place"))
        piece = places >> (BITS - PIECES)
        for p in np.unique(piece):
            bits = pieces.setdefault(int(p), np.zeros(1 << (BITS - PIECES), bool))
            bits[places[piece == p] & ((1 << (BITS - PIECES)) - 1)] = True
    for p, bits in pieces.items():
        yield pa.RecordBatch.from_pydict({"piece": [p], "bits": [np.packbits(bits).tobytes()]})


def member_table(hashes: DataFrame, column: str) -> Broadcast:
    """The table for the 64-bit hashes in ``column``, on every executor."""
    place = F.shiftrightunsigned(F.col(column), 64 - BITS).alias("place")
    dealt = hashes.select(place).repartition(1 << (PIECES - 2), F.shiftright("place", BITS - PIECES))
    rows = dealt.mapInArrow(_fill, "piece long, bits binary").toArrow()
    table = np.zeros((1 << PIECES, 1 << (BITS - PIECES - 3)), np.uint8)
    for piece, bits in zip(rows["piece"].to_pylist(), rows["bits"].to_pylist(), strict=True):
        table[piece] |= np.frombuffer(bits, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(table.ravel())


def may_contain(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes that are surely not in the set."""
    place = hashes >> np.uint64(64 - BITS)
    return (table[place >> np.uint64(3)] >> (7 - (place & np.uint64(7))).astype(np.uint8)) & 1 == 1


def rows_in(rows: DataFrame, key: str, table: Broadcast, inside: bool = True) -> DataFrame:
    """Rows whose ``key`` may be in a table made of ``xxhash64(key)``, or with ``inside=False`` all others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = may_contain(table.value, np.asarray(batch.column(batch.num_columns - 1)).view(np.uint64))
            yield batch.select(batch.schema.names[:-1]).filter(pa.array(found == inside))

    return rows.withColumn("_hash", F.xxhash64(key)).mapInArrow(run, rows.schema)
