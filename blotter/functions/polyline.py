"""Encoded-polyline checks and decoding.

The public polyline format stores each coordinate delta, in units of 1e-5
degrees, as a zig-zag signed integer split into 5-bit groups (lowest group
first), each group written as ``chr(group + 63)`` with ``0x20`` set on every
group but the last. In character terms: a value is a run of characters from
``_`` to ``~`` (continuation) ended by one from ``?`` to ``^``. Values
alternate latitude and longitude; positions are running sums from (0, 0).

Validity is checked with native string functions that take one pass over the
text. Whole paths need running sums, which Spark has no scan primitive for, so
:func:`explode_points` decodes batches of texts with array arithmetic inside
the tasks and hands the points on in pieces of bounded size.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators.grid import GridSpec

# The batch decoder runs in Python workers; shipping this module's code with
# the task (by value) means executors need the library's dependencies only,
# not the library itself on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters that continue a value; every other character of the format ends one.
_CONTINUATION = "".join(chr(c) for c in range(ord("_"), ord("~") + 1))
# Units per degree.
PRECISION = 100000.0
# Characters decoded together, and points per output batch.
CHUNK_CHARS, CHUNK_POINTS = 1 << 20, 1 << 17
# Texts with a run of so many continuation characters are decoded with Python
# integers: their values may not fit the sums of 64 bits that all others use.
_LONG_RUN = re.compile("[_-~]{9}")


def polyline_malformed(text: str | Column) -> Column:
    """True when the text has a character outside ``?``..``~``, ends inside a
    value, or holds an odd number of values. NULL and empty text are not
    malformed (they have no points)."""
    t = F.col(text) if isinstance(text, str) else text
    n_values = F.length(F.translate(t, _CONTINUATION, ""))
    bad = t.rlike("[^?-~]") | t.rlike(r"[_-~]\z") | (n_values % 2 == 1)
    return F.coalesce(bad, F.lit(False))


def _decode_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Decode a batch of well-formed, non-empty polyline texts at once.

    All texts are laid end to end in one byte array and decoded with array
    operations: terminators split the values, each value sums its 5-bit
    groups, the zig-zag sign is undone, and the running sums are taken over
    the whole batch and then re-based at each text's first point. Returns
    ``(text_index, point_idx, lat, lng)``.
    """
    lengths = np.fromiter((len(t) for t in texts), dtype=np.int64, count=len(texts))
    b = np.frombuffer("".join(texts).encode("ascii"), dtype=np.uint8).astype(np.int64) - 63
    term = b < 32
    ends = np.flatnonzero(term)
    starts = np.concatenate(([0], ends[:-1] + 1))
    value_of_char = np.concatenate(([0], np.cumsum(term)[:-1]))
    pos = np.arange(b.size) - starts[value_of_char]
    raw = np.add.reduceat((b & 31) << (5 * pos), starts)
    values = (raw >> 1) ^ -(raw & 1)

    values_before = np.concatenate(([0], np.cumsum(term)[np.cumsum(lengths) - 1]))
    points_per_text = np.diff(values_before) // 2
    first_point = np.concatenate(([0], np.cumsum(points_per_text)[:-1]))
    text_of_point = np.repeat(np.arange(len(texts)), points_per_text)
    point_idx = np.arange(text_of_point.size) - first_point[text_of_point]
    sums = []
    for deltas in (values[0::2], values[1::2]):
        run = np.concatenate(([0], np.cumsum(deltas)))
        sums.append((run[1:] - run[first_point[text_of_point]]).astype(np.float64) / PRECISION)
    return text_of_point, point_idx, *sums


def _decode_long_values(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`_decode_texts` for one text whose values may have any length."""
    sums, values, value, shift = [0, 0], [], 0, 0
    for c in text.encode("ascii"):
        value |= (c - 63 & 31) << shift
        shift += 5
        if c < 95:
            side = len(values) % 2
            sums[side] += ~(value >> 1) if value & 1 else value >> 1
            values.append(sums[side] / PRECISION)
            value = shift = 0
    n = len(values) // 2
    return np.zeros(n, np.int64), np.arange(n), np.array(values[0::2], float), np.array(values[1::2], float)


def _decode_chunks(texts: list[str]):
    """Decoded pieces of a batch of texts: the rows they came from and their points."""
    held: list[int] = []
    size = 0
    for row, text in enumerate(texts):
        if _LONG_RUN.search(text):
            _, *points = _decode_long_values(text)
            yield np.full(len(points[0]), row), *points
            continue
        held.append(row)
        size += len(text)
        if size >= CHUNK_CHARS:
            of, *points = _decode_texts([texts[i] for i in held])
            yield np.array(held)[of], *points
            held, size = [], 0
    if held:
        of, *points = _decode_texts([texts[i] for i in held])
        yield np.array(held)[of], *points


def cell_lengths(df: DataFrame, spec: GridSpec, text: str = "points", km_per_degree: tuple[float, float] = (1.0, 1.0)) -> DataFrame:
    """The length of each row's polyline in every grid cell that it crosses.

    ``text`` is replaced by ``cell_id`` and ``km``; a row gives one row per cell, and one with a NULL cell for
    what lies outside the grid. Points are joined by straight lines in latitude and longitude, whose degrees
    are ``km_per_degree`` long. A stretch along an edge between cells counts in the one north or east of it.
    Malformed, empty and NULL texts and single points give no rows.

    Each segment is cut where it crosses a grid line, for all segments of a batch at once, inside the tasks that
    decode the texts; only the sums per cell leave them.
    """
    good = df.where(F.col(text).isNotNull() & (F.length(text) > 0) & ~polyline_malformed(text))
    keep = [f for f in df.schema.fields if f.name != text]
    names = [f.name for f in keep]
    out_schema = T.StructType([*keep, T.StructField("cell_id", T.LongType()), T.StructField("km", T.DoubleType())])

    south = spec.lat0 + np.arange(spec.rows + 1) * spec.dlat
    west = spec.lon0 + np.arange(spec.cols + 1) * spec.dlon

    def measure(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            for rows, _, lat, lng in _decode_chunks(pdf[text].tolist()):
                same = np.flatnonzero(rows[1:] == rows[:-1])
                for at in range(0, len(same), CHUNK_POINTS):
                    a = same[at : at + CHUNK_POINTS]
                    of, cell, km = _cut_segments(lat[a], lng[a], lat[a + 1], lng[a + 1], south, west, km_per_degree)
                    keys, place = np.unique(np.stack((rows[a][of], cell)), axis=1, return_inverse=True)
                    out = pdf[names].iloc[keys[0]].reset_index(drop=True)
                    out["cell_id"] = pd.array(np.where(keys[1] < 0, 0, keys[1]), "Int64")
                    out.loc[keys[1] < 0, "cell_id"] = pd.NA
                    out["km"] = np.bincount(place.ravel(), km, keys.shape[1])
                    yield out

    return good.mapInPandas(measure, out_schema)


def _crossings(a: np.ndarray, b: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where segments from ``a`` to ``b`` on one axis cross grid lines: segment numbers and fractions of the way."""
    first = np.searchsorted(edges, np.minimum(a, b), side="right")
    count = np.maximum(0, np.searchsorted(edges, np.maximum(a, b), side="left") - first)
    of = np.repeat(np.arange(len(a)), count)
    line = edges[first[of] + np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)]
    return of, (line - a[of]) / (b[of] - a[of])


def _cut_segments(lat0: np.ndarray, lng0: np.ndarray, lat1: np.ndarray, lng1: np.ndarray, south: np.ndarray,
                  west: np.ndarray, km_per_degree: tuple[float, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segments cut at the grid's lines: segment number, cell id (-1 outside the grid) and length of each piece."""
    n = np.arange(len(lat0))
    by_row, by_col = _crossings(lat0, lat1, south), _crossings(lng0, lng1, west)
    of = np.concatenate((n, by_row[0], by_col[0], n))
    way = np.concatenate((np.zeros(len(n)), by_row[1], by_col[1], np.ones(len(n))))
    order = np.lexsort((way, of))
    of, way = of[order], way[order]
    piece = np.flatnonzero(of[1:] == of[:-1])
    of, middle, part = of[piece], (way[piece] + way[piece + 1]) / 2, way[piece + 1] - way[piece]
    high, wide = lat1 - lat0, lng1 - lng0
    row = np.searchsorted(south, lat0[of] + middle * high[of], side="right") - 1
    col = np.searchsorted(west, lng0[of] + middle * wide[of], side="right") - 1
    cols = len(west) - 1
    inside = (row >= 0) & (row < len(south) - 1) & (col >= 0) & (col < cols)
    km = np.hypot(high * km_per_degree[0], wide * km_per_degree[1])
    return of, np.where(inside, row * cols + col, -1), part * km[of]


def _pieces(batch: pa.RecordBatch):
    """The rows of a batch in slices whose texts, listed in the last column, have at most ``CHUNK_CHARS`` characters (or one row)."""
    lists = batch.column(batch.num_columns - 1)
    chars = np.concatenate(([0], np.cumsum(pc.binary_length(lists.flatten()).fill_null(0))))
    ends = chars[np.concatenate(([0], np.cumsum(pc.list_value_length(lists).fill_null(0))))]
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + CHUNK_CHARS, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def with_paths(df: DataFrame, texts: str = "texts", out: str = "paths") -> DataFrame:
    """Add the decoded points of every text in the array column ``texts``, as one array of points per text.

    An empty text has no points; a NULL or malformed one gives NULL. Texts are decoded as Arrow arrays of
    bounded size, so rows keep their other columns without a shuffle.
    """
    point = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType())])
    good = F.transform(texts, lambda t: F.when(~polyline_malformed(t), t))
    schema = T.StructType([*df.schema.fields, T.StructField(out, T.ArrayType(T.ArrayType(point)))])

    def decode(batches):
        for batch in (piece for whole in batches for piece in _pieces(whole)):
            lists = batch.column(batch.num_columns - 1)
            listed = lists.flatten()
            held = listed.to_pylist()
            full = [i for i, text in enumerate(held) if text]
            pieces = list(_decode_chunks([held[i] for i in full]))
            of, _, lat, lng = (np.concatenate(x) for x in zip(*pieces)) if pieces else [np.zeros(0)] * 4
            order = np.argsort(of, kind="stable")  # texts with long values are decoded apart from the others
            sizes = np.zeros(len(held), np.int64)
            sizes[full] = np.bincount(of.astype(np.int64), minlength=len(full))
            points = pa.StructArray.from_arrays([pa.array(lat[order], pa.float64()), pa.array(lng[order], pa.float64())], ["lat", "lng"])
            ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            missing = np.array([text is None for text in held], bool)
            paths = pa.ListArray.from_arrays(pa.array(ends), points, mask=pa.array(missing))
            rows = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).fill_null(0)))).astype(np.int32)
            whole = pa.ListArray.from_arrays(pa.array(rows), paths, mask=lists.is_null())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], whole], [*batch.schema.names[:-1], out])

    return df.withColumn("_good", good).mapInArrow(decode, schema)


def explode_points(df: DataFrame, text: str = "points", stride: int = 1, outer: bool = False) -> DataFrame:
    """One row per decoded point (every ``stride``-th) of each row's polyline.

    The other columns pass through; ``text`` is replaced by ``point_idx``
    (from 0 within each text), ``lat`` and ``lng``. Malformed, empty and NULL
    texts give no rows; with ``outer`` they give one row with a NULL point. Decoding runs batch-wise on Arrow data inside the
    tasks (``mapInPandas``): Spark has no scan primitive for running sums, and
    a window would shuffle every point.
    """
    if outer:
        good = df.withColumn(text, F.when(~polyline_malformed(text), F.col(text)))
    else:
        good = df.where(F.col(text).isNotNull() & (F.length(text) > 0) & ~polyline_malformed(text))
    keep = [f for f in df.schema.fields if f.name != text]
    out_schema = T.StructType(keep + [
        T.StructField("point_idx", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
    ])
    names = [f.name for f in keep]

    def decode(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            has_points = pdf[text].str.len() > 0
            if outer and not has_points.all():
                empty = pdf.loc[~has_points, names]
                yield empty.assign(point_idx=pd.array([pd.NA] * len(empty), "Int32"), lat=np.nan, lng=np.nan)
            pdf = pdf[has_points]
            for piece in _decode_chunks(pdf[text].tolist()):
                keep = piece[1] % stride == 0
                rows, idx, lat, lng = (x[keep] for x in piece)
                for at in range(0, len(rows), CHUNK_POINTS):
                    part = slice(at, at + CHUNK_POINTS)
                    out = pdf[names].iloc[rows[part]].reset_index(drop=True)
                    out["point_idx"] = idx[part].astype(np.int32)
                    out["lat"] = lat[part]
                    out["lng"] = lng[part]
                    yield out

    return good.mapInPandas(decode, out_schema)
