"""Web archives (WARC 1.1) of pages, with an index that finds single captures without reading the archives.

Records lie one after the other in large files. The index has two levels: captures sorted by their URL with the
host turned round (``com,example,www)/path``) in compressed blocks, and a sparse directory with the first key of
each block. A lookup searches the directory and then one block by halves, and gets the file and the bytes to read.

Archives are written by Spark's text writer, so a lost task leaves nothing behind. Single ranges are read with
pyarrow's file systems (local or mounted folders, S3, GCS, HDFS), since Spark's readers take files from the start.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import broadcast_if_small, checkpointed

#: Payloads of fewer bytes are stored again each time.
LEAST_REVISIT = 1000
#: Captures in an index block, and bytes read at once from an archive.
BLOCK_ENTRIES, WINDOW = 512, 1 << 22
MAX_BROADCAST_PAYLOADS = 500_000
#: pyarrow's names for stores that Spark names otherwise.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_END = "\r\n"


def _header(name: str, value: Column) -> Column:
    """A header line; none for a null value. Line breaks can't stand in one."""
    clean = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(_END)), F.lit(""))


def write_archives(pages: DataFrame, folder: str, captured: str = "2000-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) into archive files in the new folder ``folder``.

    Of pages with equal payloads of at least ``LEAST_REVISIT`` bytes, the one with the largest id is stored, and the
    others only refer to it. A null html is an empty payload; a null url leaves out the record's target.
    ``captured`` is the time of the capture, which the pages don't tell.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    size = F.octet_length(payload)
    key = F.when(size >= LEAST_REVISIT, F.sha2(payload.cast("binary"), 256))
    known = pages.select("page_id", "url", key.alias("_key")).where("_key is not null").groupBy("_key").agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.struct("page_id", "url")).alias("_first")).where("_n > 1").drop("_n")
    rows = pages.select("page_id", "url", payload.alias("html"), size.alias("size"), key.alias("_key"))
    rows = rows.join(broadcast_if_small(known, MAX_BROADCAST_PAYLOADS), "_key", "left")
    again = F.coalesce(F.col("page_id") < F.col("_first.page_id"), F.lit(False))

    number = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
                    F.col("size").cast("string"), F.lit(_END * 2))
    block = F.when(again, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        _header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _header("WARC-Record-ID", number(F.col("page_id"))),
        _header("WARC-Date", F.lit(captured)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1(F.col("html").cast("binary")))),
        _header("WARC-Refers-To", F.when(again, number(F.col("_first.page_id")))),
        _header("WARC-Refers-To-Target-URI", F.when(again, F.col("_first.url"))),
        _header("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit(f"Content-Type: application/http;msgtype=response{_END}Content-Length: "),
        F.octet_length(block).cast("string"), F.lit(_END * 2), block)
    rows.select(record.alias("value")).write.option("lineSep", _END * 2).text(folder)


def url_key(url: str | None) -> str:
    """A URL as index key: host turned round, without scheme, port and fragment; an empty key for none."""
    if not url:
        return ""
    url = url.replace("\r", "%0D").replace("\n", "%0A")  # as in a record's header
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:  # not a URL by the rules
        return quote(url, safe="/:?=&%,")
    return quote(f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else ""), safe="/:?=&%,)")


def _open(path: str) -> pa.NativeFile:
    scheme, found, rest = path.partition(":")
    store, place = fs.FileSystem.from_uri(_SCHEMES.get(scheme, scheme) + found + rest)
    return store.open_input_file(place)


class _Archive:
    """Ranges of one archive file, read in large pieces."""

    def __init__(self, path: str) -> None:
        self.path, self.file, self.at, self.piece = path, _open(path), 0, b""
        self.size = self.file.size()

    def read(self, offset: int, length: int) -> bytes:
        if not self.at <= offset <= offset + length <= self.at + len(self.piece):
            self.at, self.piece = offset, self.file.read_at(max(length, min(WINDOW, self.size - offset)), offset)
        return self.piece[offset - self.at : offset - self.at + length]

    def headers(self, offset: int) -> tuple[dict[str, str], int]:
        """A record's named fields in lower case, and where its block starts."""
        length = 1 << 11
        while (end := (head := self.read(offset, min(length, self.size - offset))).find(b"\r\n\r\n")) < 0:
            if offset + length >= self.size:
                raise ValueError(f"no record at {offset} of {self.path}")
            length *= 4
        lines = head[:end].decode().split(_END)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record at {offset} of {self.path}")
        named = (line.partition(":") for line in lines[1:])
        return {name.lower(): value.strip() for name, _, value in named}, offset + end + 4

    def records(self) -> Iterator[tuple[int, int, dict[str, str]]]:
        """Offset, length and fields of every record."""
        at = 0
        while at < self.size:
            fields, block = self.headers(at)
            end = block + int(fields["content-length"])
            yield at, end - at, fields
            at = end + 4


def _page(value: str | None) -> int | None:
    return int(value.rpartition(":")[2].rstrip(">")) if value else None


@dataclass(frozen=True)
class CaptureIndex:
    """Compressed ``blocks`` of sorted captures, and the first key and the number of each part that they lie in."""

    blocks: DataFrame
    starts: list[str]
    parts: list[int]


def index_archives(spark: SparkSession, folder: str) -> CaptureIndex:
    """The index of all archive files in ``folder``. Only the records' headers are looked at."""
    files = spark.read.format("binaryFile").load(folder).select("path")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                lines = [(url_key(x.get("warc-target-uri")), f"{path}\t{at}\t{size}\t{x.get('warc-refers-to-target-uri', '')}")
                         for at, size, x in _Archive(path).records()]
                for at in range(0, len(lines), 50_000):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*lines[at : at + 50_000])], ["key", "entry"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ENTRIES):
                rows = batch.slice(at, BLOCK_ENTRIES).to_pylist()
                data = zlib.compress("\n".join(f"{row['key']}\t{row['entry']}" for row in rows).encode())
                yield pa.RecordBatch.from_pydict({"part": [rows[0]["part"]], "first": [rows[0]["key"]], "data": [data]})

    captures = checkpointed(files.mapInArrow(scan, "key string, entry string"))
    in_order = captures.repartitionByRange("key", "entry").sortWithinPartitions("key", "entry")
    blocks = checkpointed(in_order.withColumn("part", F.spark_partition_id()).mapInArrow(pack, "part long, first string, data binary"))
    starts = blocks.groupBy("part").agg(F.min("first").alias("first")).orderBy("part").collect()  # one row per partition
    return CaptureIndex(blocks, [row["first"] for row in starts], [row["part"] for row in starts])


def find_captures(index: CaptureIndex, urls: DataFrame) -> DataFrame:
    """``file, offset, length, refers_to_url`` of every capture of the URLs in column ``url``; a null one finds those without."""
    starts, parts = index.starts, index.parts

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {url_key(url) for url in batch.column("url").to_pylist()}
            rows = [(part, key) for key in keys for part in parts[max(0, bisect_left(starts, key) - 1) : bisect_right(starts, key)]]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string()))], ["part", "key"])

    def look(blocks: pa.Table, wanted: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("first")
        first, data = blocks.column("first").to_pylist(), blocks.column("data")
        found, opened, lines = [], None, []
        for key in sorted(wanted.column("key").to_pylist()):
            for number in range(max(0, bisect_left(first, key) - 1), bisect_right(first, key)):
                if number != opened:
                    opened, lines = number, zlib.decompress(data[number].as_py()).decode().split("\n")
                for line in lines[bisect_left(lines, key + "\t") :]:
                    if not line.startswith(key + "\t"):
                        break
                    found.append(line.split("\t")[1:])
        file, offset, length, refers = zip(*found) if found else ((), (), (), ())
        return pa.table({"file": pa.array(file, pa.string()), "offset": pa.array(map(int, offset), pa.int64()),
                         "length": pa.array(map(int, length), pa.int64()), "refers_to_url": pa.array(refers, pa.string())})

    wanted = urls.select("url").distinct().mapInArrow(deal, "part long, key string").distinct()
    schema = "file string, offset long, length long, refers_to_url string"
    return index.blocks.groupBy("part").cogroup(wanted.groupBy("part")).applyInArrow(look, schema)


def read_captures(captures: DataFrame) -> DataFrame:
    """``page_id, url, record_type, refers_to`` and ``payload`` of the records at ``file, offset, length``.

    Ranges are dealt by file and place, so a task reads neighbouring records together. A revisit has no payload.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, rows, size = None, [], 0
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        made = lambda: pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["page_id", "url", "record_type", "refers_to", "payload"])
        for batch in batches:
            for row in batch.to_pylist():
                if archive is None or archive.path != row["file"]:
                    archive = _Archive(row["file"])
                fields, block = archive.headers(row["offset"])
                content = archive.read(block, row["offset"] + row["length"] - block)
                kind = fields["warc-type"]
                payload = content[content.index(b"\r\n\r\n") + 4 :] if kind == "response" else None
                rows.append((_page(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, _page(fields.get("warc-refers-to")), payload))
                size += len(payload or b"")
                if size > WINDOW:
                    yield made()
                    rows, size = [], 0
        if rows:
            yield made()

    places = checkpointed(captures.select("file", "offset", "length").distinct())
    dealt = places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return dealt.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload binary")


def captured_payloads(index: CaptureIndex, urls: DataFrame) -> DataFrame:
    """Size and SHA-1 of the whole payload of every capture of the URLs, for revisits that of the record they refer to.

    ``page_id, url, payload_bytes, payload_digest, record_type, refers_to``. The records that revisits refer to are
    looked up by their own URL.
    """
    found = checkpointed(find_captures(index, urls))
    referred = F.when(F.col("refers_to_url") != "", F.col("refers_to_url"))
    originals = find_captures(index, found.select(referred.alias("url")).distinct())
    records = read_captures(found.unionByName(originals)).select(
        "page_id", "url", "record_type", "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    records = checkpointed(records)
    stored = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    again = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
    again = again.join(stored.dropDuplicates(["refers_to"]), "refers_to", "left")
    whole = records.where("record_type = 'response'").unionByName(again)
    return whole.select("page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to")
