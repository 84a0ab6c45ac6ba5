"""Array arithmetic over Arrow batches of texts: words, hashes and winnowing.

Operators that look at every word or byte of a corpus call these helpers from
``mapInArrow``. A batch is cut into blocks of a few megabytes of text, and each
block is worked on as flat NumPy arrays, so memory follows the block size (or a
single longer text), never the number of rows in a partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def _word_table(separators: Iterable[int]) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Words are runs of bytes other than ASCII white space.
PLAIN_WORDS = _word_table([0x20, *range(0x09, 0x0E)])
#: Words are runs of digits, lower-case ASCII letters and all non-ASCII characters.
LETTER_WORDS = _word_table([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold at most ``limit`` bytes together (or one longer text)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = byte_offsets(batch.column(text))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + limit, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def byte_offsets(texts: pa.Array) -> np.ndarray:
    """Where each text starts in the array's value buffer, and the end of the last."""
    raw = np.frombuffer(texts.buffers()[1], np.int32)
    return raw[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and the offsets of each text in them; a null text has none."""
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = byte_offsets(texts)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a block of texts.

    ``start`` and ``end`` are byte positions in ``data``; text ``r`` has the
    words ``first[r]`` up to ``first[r + 1]``; ``row`` is the text of each word.
    """

    def __init__(self, texts: pa.Array, table: np.ndarray, lower: bool = False):
        data, self.offsets = text_bytes(texts)
        self.data = LOWER[data] if lower else data
        inside = table[self.data]
        cut = np.zeros(len(data) + 1, bool)
        cut[self.offsets] = True
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside
        after = np.zeros(len(data) + 1, bool)
        after[:-1] = inside
        self.start = np.flatnonzero(after & (~before | cut))
        self.end = np.flatnonzero(before & (~after | cut))
        self.first = np.searchsorted(self.start, self.offsets)
        self.count = np.diff(self.first)
        self.row = np.repeat(np.arange(len(texts)), self.count)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return span_hashes(self.data, self.start, self.end)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base and of its inverse, as two rows."""
    have = _powers.get(0)
    if have is None or have.shape[1] < n:
        both = np.empty((2, max(n, BLOCK_BYTES + 1)), np.uint64)
        both[0], both[1] = _BASE, _BASE_INVERSE
        both[:, 0] = 1
        _powers[0] = have = np.multiply.accumulate(both, axis=1)
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running sums of ``values[i] * base**i``, from which any span's hash follows."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0, : len(values)], out=sums[1:])
    return sums


def hashes_between(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``start`` to ``end``; equal content gives equal hashes wherever it stands."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1, start] + (end - start).astype(np.uint64))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans."""
    return hashes_between(prefix_sums(_SYMBOLS[data]), start, end)


def gram_hashes(values: np.ndarray, k: int) -> np.ndarray:
    """Hashes of every ``k`` consecutive values (``len(values) - k + 1`` of them)."""
    n = len(values) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = prefix_sums(values)
    grams = sums[k:] - sums[:n]
    grams *= powers(n)[1, :n]
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(29)
    return grams


#: Low bits that hold a position while grams are compared; an Arrow text has fewer bytes than this can count.
_PLACE_BITS = np.uint64(31)


def winnow(grams: np.ndarray, row: np.ndarray, k: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mark the smallest gram of every ``window`` consecutive grams of one text.

    ``row`` names the text of each value the grams were made of. Returns the
    marked grams and the first and last span of ``k + window - 1`` values that chose
    each: equal spans choose the same gram, wherever they stand. Of equal grams
    the first is chosen.
    """
    n = len(grams) - window + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    low = (grams >> _PLACE_BITS) << _PLACE_BITS
    low |= np.arange(len(low), dtype=np.uint64)
    span = 1
    while span < window:
        step = min(span, window - span)
        low = np.minimum(low[: len(low) - step], low[step:])
        span += step
    spans = np.flatnonzero(row[:n] == row[k + window - 2 : k + window - 2 + n])
    if not len(spans):
        return (np.zeros(0, np.int64),) * 3
    chosen = (low[spans] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    return chosen[first], spans[first], spans[np.append(first[1:], len(spans)) - 1]


def cover(start: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in any of the spans."""
    depth = np.bincount(start, minlength=n + 1)[: n + 1] - np.bincount(end, minlength=n + 1)[: n + 1]
    return np.cumsum(depth)[:n] > 0


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edge = np.diff(np.concatenate(([0], mask.astype(np.int8), [0])))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def gather(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the spans one after another, and the offsets of each."""
    offsets = np.concatenate(([0], np.cumsum(end - start)))
    place = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)
    return data[place], offsets


def binary_array(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.binary()) -> pa.Array:
    """An Arrow array of texts or byte strings from their bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def spans_by_row(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a list column in one array, and the row of each; null lists are empty."""
    counts = np.asarray(column.value_lengths().fill_null(0))
    return np.asarray(column.flatten()), np.repeat(np.arange(len(column)), counts)
