"""Web archives: exact round trips, and recovery from damage made for the test."""

from __future__ import annotations

import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roomtally.llm import archives
from roomtally.operators import lookup
from roomtally.session import job_folder

COPY = "<p>the same page</p>" * 10
# Made-up pages, some of which hold text that looks like archive records.
PAGES = [
    (7, "https://a.example/1", COPY),
    (3, "https://a.example/2", COPY),
    (3, "https://a.example/3", COPY),
    (9, None, COPY),
    (None, "https://a.example/ \r\nWARC-Type: x", COPY),
    (1, "u", "short"),
    (2, "u", "short"),
    (4, "u", None),
    (5, "u", ""),
    (6, "u", "é" * 50),
    (8, "u", "é" * 50),
    (10, "u", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n\0 \x1f"),
    (11, "u", "x" * 300_000 + "\r\n\r\n"),
]


def expected():
    first = {}
    for page, _, html in PAGES:
        if page is not None and len((html or "").encode()) >= 100:
            first[html] = min(page, first.get(html, page))
    for page, _, html in PAGES:
        data, source = (html or "").encode(), first.get(html, page)
        revisit = source != page
        yield page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", source if revisit else None, None if revisit else data


@pytest.mark.parametrize("heavy", [1_000, 0])
def test_archives_return_every_page(spark, monkeypatch, heavy):
    monkeypatch.setattr(lookup, "HEAVY", heavy)
    pages = spark.createDataFrame([(*page, "x", 1) for page in PAGES], "page_id bigint, url string, html string, digest string, first int")
    path = job_folder(spark, "archives")
    archives.write_archives(pages.repartition(3), path)
    found = archives.read_archives(spark, path)
    assert found.where("problem IS NOT NULL").count() == 0
    rows = found.select(
        archives.page_number(F.col("record_id")), "payload_bytes", "payload_digest", "type", archives.page_number(F.col("refers_to")), "payload"
    ).collect()
    plain = Counter((*row[:5], None if row[5] is None else bytes(row[5])) for row in rows)
    assert plain == Counter(expected())


def test_no_pages_give_no_records(spark):
    path = job_folder(spark, "archives")
    archives.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), path)
    assert archives.read_archives(spark, path).count() == 0


def record(text: bytes, digest: bytes | None = None) -> bytes:
    sha = digest or hashlib.sha256(text).hexdigest().encode()
    return b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha256:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (sha, len(text), text)


# Deliberately damaged archives: their bytes, and the texts and gaps that a reader must find.
ONE, TWO = record(b"one"), record(b"two")
DAMAGED = [
    (b"", [], []),
    (ONE + TWO, [b"one", b"two"], []),
    (b"noise" + ONE, [b"one"], [(0, 5)]),
    (ONE + TWO[:-6], [b"one"], [(len(ONE), len(TWO) - 6)]),
    (ONE[:30] + TWO, [b"two"], [(0, 30)]),
    (ONE.replace(b"one", b"0ne") + TWO, [b"two"], [(0, len(ONE))]),
    (record(ONE, b"00") + TWO, [b"two"], [(0, len(record(ONE, b"00")))]),
    (ONE.replace(b"Length: 3", b"Length: 9") + TWO, [b"two"], [(0, len(ONE))]),
    (gzip.compress(ONE) + gzip.compress(TWO), [b"one", b"two"], []),
    (gzip.compress(ONE)[:-9] + b"?" + gzip.compress(TWO) + ONE, [b"two", b"one"], [(0, len(gzip.compress(ONE)) - 8)]),
    (gzip.compress(ONE + TWO) + b"\x1f\x8b\x08", [b"one", b"two"], [(len(gzip.compress(ONE + TWO)), 3)]),
]


@pytest.mark.parametrize("data,texts,gaps", DAMAGED)
def test_reader_recovers_records_behind_damage(data, texts, gaps):
    rows = list(archives.salvage(data))
    assert [row["payload"] for row in rows if "problem" not in row] == texts
    assert [(row["start"], row["length"]) for row in rows if "problem" in row] == gaps
