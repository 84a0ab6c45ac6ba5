"""Archives come back as they were written, whole or by single URLs; the pages are made up for the tests."""

from __future__ import annotations

import tempfile
from hashlib import sha1

import pytest

from blotter.llm import warc

TRAP = "<p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 9\r\n\r\n</p>"
LONG = "é" * 500
PAGES = [
    (1, "http://www.example.com/a", "<html>one</html>"), (2, "http://www.example.com/a", LONG), (3, "https://b.example.org:80/?q=1#x", LONG),
    (4, None, LONG), (5, "http://example.com", TRAP * 40), (6, "http://example.com/", ""), (7, "http://example.com/\r\nX: y", None),
    (8, "no url\tat all", "x" * 999), (9, "http://[bad", "x" * 999), (10, "http://www.example.com/a", "tail\r\n\r\n"),
    *[(n, f"http://host{n % 7}.example.net/{n}", f"page {n} " * (n % 300)) for n in range(11, 400)],
]


@pytest.fixture(scope="module")
def archives(spark):
    folder = tempfile.mkdtemp(prefix="warc-") + "/archives"
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, size string").repartition(3)
    warc.write_archives(pages, folder)
    return pages, folder


def expected(pages):
    last = {}
    for n, _, html in PAGES:
        last[html] = n
    facts = lambda n, html: (n, len((html or "").encode()), sha1((html or "").encode()).hexdigest())
    again = lambda n, html: len((html or "").encode()) >= 1000 and last[html] != n
    return sorted((*facts(n, html), *(("revisit", last[html]) if again(n, html) else ("response", None))) for n, _, html in pages)


@pytest.mark.parametrize("entries", [3, 512])
def test_pages_come_back(spark, archives, monkeypatch, entries):
    monkeypatch.setattr(warc, "BLOCK_ENTRIES", entries)
    pages, folder = archives
    index = warc.index_archives(spark, folder)
    got = warc.captured_payloads(index, pages).drop("url").collect()
    assert sorted(tuple(r) for r in got) == expected(PAGES)


def test_single_urls(spark, archives):
    index = warc.index_archives(spark, archives[1])
    wanted = spark.createDataFrame([("http://www.example.com/a",), ("http://www.example.com/",), ("http://host3.example.net/38",)], "url string")
    found = warc.read_captures(warc.find_captures(index, wanted)).collect()
    texts = {n: html.encode() for n, _, html in PAGES if n in (1, 10, 38)} | {2: None}
    assert {r["page_id"]: r["payload"] and bytes(r["payload"]) for r in found} == texts


def test_no_pages(spark):
    folder = tempfile.mkdtemp(prefix="warc-") + "/archives"
    none = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(none, folder)
    assert warc.captured_payloads(warc.index_archives(spark, folder), none).count() == 0
