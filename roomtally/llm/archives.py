"""Web pages in WARC archives, written by Spark and read back in spite of damage.

Each record is one row of a text file whose lines end the way records do, so Spark
writes, commits and repeats archive files like any other output, on any file system.
A payload that several pages share is stored once; the others revisit it.

The reader takes plain records and gzip members. It checks each record's framing
and digest. After a failed check it looks for the next place where a valid member
or record begins, goes on there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.llm.bloom import blocks_for, build_filter, might_contain
from roomtally.llm.stored import stored
from roomtally.operators.lookup import lookup

_END = "\r\n\r\n"
_FILE = 32 << 20  # bytes of page text in a written file, about
_PAGE = "urn:x-page:"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_BEGIN = re.compile(_VERSION.pattern + rb"|\x1f\x8b\x08")
_GZIP = b"\x1f\x8b"
_CHUNK = 1 << 16
_HEADER = 1 << 20  # most bytes of a record's header
_NUMBER = re.compile("[0-9]{1,18}")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = """file string, start bigint, length bigint, problem string, type string, record_id string, refers_to string,
    url string, payload binary, payload_bytes bigint, payload_digest string"""


def _urn(page: str) -> Column:
    return F.concat(F.lit(f"<{_PAGE}"), F.col(page).cast("string"), F.lit(">"))


def _headers(**values: Column) -> Column:
    """Header lines, those with a null value left out."""
    return F.concat_ws("\r\n", *[F.concat(F.lit(f"{name.replace('_', '-')}: "), value) for name, value in values.items()])


def with_first_copies(pages: DataFrame, least: int = 100) -> DataFrame:
    """``pages`` with ``html`` filled, its ``digest`` and ``first``: the smallest page with the same
    payload of ``least`` bytes or more, NULL for that page itself and for smaller payloads.

    A Bloom filter of the digests that repeat spares most other pages the join.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    long = pages.where(F.octet_length("html") >= least)
    copies = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = stored(copies, "page_copies")
    blocks = blocks_for(copies.count())
    repeats = might_contain(build_filter(copies, "digest", blocks), F.col("digest"), blocks)
    found = lookup(pages.where(repeats), copies, "digest", "copies").withColumn("first", F.expr("nullif(first, page_id)"))
    return found.unionByName(pages.where(~repeats), allowMissingColumns=True)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least: int = 100) -> None:
    """Write a WARC record for each row of ``pages`` (``page_id, url, html``) under ``path``.

    A null page text is empty. Of pages with equal texts of ``least`` bytes or more
    only the smallest page id's is stored; repeated rows of it each are. A page
    without an id is stored, or revisits another, like any other. Control characters and
    blanks in an address are written as percent codes. Other columns are ignored.
    """
    pages = with_first_copies(pages, least)
    revisit = F.col("first").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _headers(Content_Type=F.lit("text/html; charset=utf-8"), Content_Length=F.octet_length("html").cast("string")),
        F.lit(_END),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    url = F.col("url")
    for character in [*map(chr, range(0x21)), "\x7f"]:
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    header = _headers(
        WARC_Type=F.when(revisit, "revisit").otherwise("response"),
        WARC_Record_ID=F.coalesce(_urn("page_id"), F.lit(f"<{_PAGE}>")),
        WARC_Date=F.lit(date),
        WARC_Target_URI=url,
        WARC_Payload_Digest=F.concat(F.lit("sha256:"), "digest"),
        WARC_Refers_To=_urn("first"),
        WARC_Profile=F.when(revisit, _REVISIT),
        Content_Type=F.lit("application/http; msgtype=response"),
        Content_Length=F.octet_length("block").cast("string"),
    )
    records = pages.withColumn("block", block).select(F.concat(F.lit("WARC/1.1\r\n"), header, F.lit(_END), "block").alias("value"))
    size = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    records.write.option("lineSep", _END).option("maxRecordsPerFile", max(1, int(_FILE / (size + 1_000)))).text(path)


class Damage(ValueError):
    """A record or member that fails a check; ``end`` is where it ends, if that is known."""

    def __init__(self, problem: str, end: int | None = None):
        super().__init__(problem)
        self.end = end


def _member(data: memoryview, start: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``start`` and where it ends."""
    unpack, parts, at = zlib.decompressobj(31), [], start
    while not unpack.eof:
        if at >= len(data):
            raise Damage("member cut short")
        try:
            parts.append(unpack.decompress(data[at : at + _CHUNK]))
        except zlib.error as error:
            raise Damage("member can't be unpacked") from error
        at += _CHUNK
    return b"".join(parts), min(at, len(data)) - len(unpack.unused_data)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _matches(digest: str, content: bytes) -> bool:
    """Whether a digest header, in hex or base 32, fits; those of unknown methods pass."""
    method, _, value = digest.partition(":")
    if method.lower() not in ("sha1", "sha256", "md5"):
        return True
    found = hashlib.new(method.lower(), content).digest()
    return value.lower() == found.hex() or value.rstrip("=") == base64.b32encode(found).decode().rstrip("=")


def _record(data: bytes, start: int) -> tuple[dict, int]:
    """The record at ``start`` and where it ends; raises ``Damage`` if a check fails."""
    if not _VERSION.match(data, start):
        raise Damage("no version line")
    body = data.find(b"\r\n\r\n", start, start + _HEADER) + 4
    if (inner := _VERSION.search(data, start + 1, max(body, 0))) and _is_record(data, inner.start()):
        raise Damage("header runs into another record")
    fields = _fields(data[start:body])
    length = fields.get("content-length", "")
    if body < 4 or not _NUMBER.fullmatch(length) or "warc-type" not in fields:
        raise Damage("header incomplete")
    end = body + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damage("length is wrong")
    block = payload = data[body:end]
    end += 4
    if not _matches(fields.get("warc-block-digest", ""), block):
        raise Damage("block digest differs", end)
    http: dict[str, str] = {}
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(head)
    digest = fields.get("warc-payload-digest", "")
    found = {name: fields.get(f"warc-{name.replace('_', '-')}") for name in ("type", "record_id", "refers_to")}
    found["url"] = fields.get("warc-target-uri")
    if found["type"] == "revisit":
        told = http.get("content-length", "")
        size = int(told) if _NUMBER.fullmatch(told) else None
        return found | {"payload_bytes": size, "payload_digest": digest.removeprefix("sha256:") or None}, end
    if not _matches(digest, payload):
        raise Damage("payload digest differs", end)
    return found | {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}, end


def _is_record(data: bytes, start: int) -> bool:
    try:
        _record(data, start)
    except Damage:
        return False
    return True


def salvage(data: bytes) -> Iterator[dict]:
    """Every sound record of an archive in order, and a row with a ``problem`` for each gap between them.

    Records of a gzip member have the member's place.
    """
    at, gap = 0, None
    while at < len(data):
        try:
            if data[at : at + 2] == _GZIP:
                content, end = _member(memoryview(data), at)
                found = list(salvage(content))
            else:
                record, end = _record(data, at)
                found = [record]
        except Damage as damage:
            gap = gap or (at, str(damage))
            following = _BEGIN.search(data, at + 1)
            at = damage.end or (following.start() if following else len(data))
            continue
        if gap:
            yield {"start": gap[0], "length": at - gap[0], "problem": gap[1]}
            gap = None
        yield from ({**record, "start": at, "length": end - at} for record in found)
        at = end
    if gap:
        yield {"start": gap[0], "length": at - gap[0], "problem": gap[1]}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, and the gaps that hold none.

    A record has its place in its file, headers, payload, and the size and SHA-256 of
    the payload, which a revisit takes from its headers. A gap has a ``problem``, the
    first check that failed there, and nothing else. A file is read as one row, so
    archives should stay well below an executor's memory. Empty files give no rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for record in salvage(data.as_py()):
                    rows.append({"file": file.as_py(), **record})
                    size += record["length"]
                    if size > _FILE // 4:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    types = {"bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    schema = pa.schema([(name, types[kind]) for name, kind in (column.split() for column in RECORDS.split(","))])
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, RECORDS)


def page_number(urn: Column) -> Column:
    """The page id in a record's identifier; NULL for a page without one."""
    return F.regexp_extract(urn, rf"^<{_PAGE}(-?[0-9]+)>$", 1).try_cast("bigint")
