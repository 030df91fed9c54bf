"""Web archives: write pages as WARC records, and read archives back past damaged parts."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm.texts import map_batches
from fieldops.session import materialize, shared_dir

# A file is read back as one value, so it must fit into an executor's memory.
RECORDS_PER_FILE = 1000
DATE = "1970-01-01T00:00:00Z"  # capture time of pages that have none
END = "\r\n\r\n"

_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_HEAD = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
_BLANK_LINE = re.compile(rb"\r\n\r\n")
HEADER_BYTES = 1 << 20  # the longest header that is waited for
_GZIP = b"\x1f\x8b\x08"
_START = re.compile(_VERSION.pattern + b"|" + re.escape(_GZIP))
_READ = 1 << 16
# Records are handed on to Spark when their payloads reach this many bytes.
_HANDED_ON = 4 << 20


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32: four groups of ten hexadecimal digits make eight each."""
    digest = F.sha1(data)
    return F.translate(F.concat(*[F.lpad(F.conv(F.substring(digest, 10 * i + 1, 10), 16, 32), 8, "0")
                                  for i in range(4)]),
                       "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) as files in ``folder``.

    Of pages with equal html, the one with the smallest page_id is a response; the others are
    revisits that name it and hold no payload.  A repeated row of the smallest page_id is a
    response too.  Null html is an empty payload; a page without id never is the one referred to
    unless all its copies lack an id.
    """
    page = pages.select("page_id", F.coalesce("html", F.lit("")).alias("payload"),
                        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "").alias("url"))
    page = page.withColumn("digest", base32_sha1(F.col("payload")))
    # Only payloads that occur more than once are looked up, in a written table: Spark then knows its
    # size, and can split the pages of a very common payload over many tasks.
    first = materialize(page.groupBy("digest").agg(F.min("page_id").alias("lookup"), F.count("*").alias("n")).filter(
        "n > 1").select("digest", "lookup", F.lit(True).alias("repeated")), "payloads")
    page = page.join(first, "digest", "left").withColumn(
        "first_id", F.when(F.col("repeated"), F.col("lookup")).otherwise(F.col("page_id")))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    is_first = F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload"), F.lit(END))
    block = F.when(is_first, F.concat(http, "payload")).otherwise(http)
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(is_first, "response").otherwise("revisit"),
        F.lit("\r\nWARC-Record-ID: "), name("page_id"),
        F.when(is_first, "").otherwise(F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            F.lit("\r\nWARC-Refers-To: "), name("first_id"))),
        F.lit(f"\r\nWARC-Date: {DATE}\r\nWARC-Target-URI: "), "url",
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block"), F.lit(END), "block")
    # Each record ends with two line breaks, which Spark's text writer adds as its separator.
    page.withColumn("block", block).select(record.alias("value")).write.option(
        "lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n") if line)
    return {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, _, v in pairs}


def _record(data: memoryview | bytearray, at: int) -> tuple[int, dict]:
    """The record that starts at ``at`` and its end; raises ValueError if a check fails."""
    head = _HEAD.match(data, at)
    if not head:
        # A header without its end may go on in the next piece; anything else is no header.
        open_end = (b"WARC/".startswith(bytes(data[at:at + 5])) and len(data) - at < HEADER_BYTES
                    and not _BLANK_LINE.search(data, at))
        raise (_CutOff if open_end else ValueError)("no record header")
    headers = _headers(head[1])
    length = headers.get("content-length", "")
    if not length.isdecimal():
        raise ValueError("no content length")
    end = head.end() + int(length)
    if end + 4 > len(data):
        raise _CutOff("wrong content length", end + 4)
    if data[end:end + 4] != END.encode():
        raise ValueError("wrong content length")
    block = bytes(data[head.end():end])
    payload, size = block, None
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(END.encode())
        size = _headers(http.partition(b"\r\n")[2]).get("content-length", "")
    kind, verified = headers.get("warc-type", ""), False
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "revisit":
        size = int(size) if size and size.isdecimal() else None
    else:
        size = len(payload)
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if digest not in ("", found):
            raise ValueError("wrong payload digest")
        verified, digest = digest != "", found
    return end + 4, {"record_id": headers.get("warc-record-id"), "record_type": kind,
                     "refers_to": headers.get("warc-refers-to"), "target_uri": headers.get("warc-target-uri"),
                     "payload_digest": digest, "payload_bytes": size, "verified": verified, "payload": payload}


class _CutOff(ValueError):
    """A record that goes on past the data at hand; ``end`` is how far, if known."""

    def __init__(self, problem: str, end: int = 0):
        super().__init__(problem)
        self.end = end


def _unpacked(data: memoryview, at: int) -> Iterator[tuple[bytes, int, str | None]]:
    """What the gzip member that starts at ``at`` holds, in pieces, each with the place reached in
    ``data`` and the member's fault, if one was met.

    Everything that can be unpacked before a fault is given: the piece with the fault is tried again
    in smaller and smaller steps.
    """
    unzip, step = zlib.decompressobj(31), _READ
    while not unzip.eof:
        if at >= len(data):
            yield b"", at, "the member is cut off"
            return
        before = unzip.copy()
        try:
            out = unzip.decompress(data[at:at + step])
        except zlib.error as e:
            if step == 1:
                yield b"", at, str(e)
                return
            unzip, step = before, step // 16
            continue
        at = min(len(data), at + step)
        yield out, at - len(unzip.unused_data), None


def _next_start(data: memoryview, at: int) -> int:
    found = _START.search(data, at)
    return found.start() if found else len(data)


def _member_records(data: memoryview, start: int, size: int) -> Iterator[dict]:
    """Records of one gzip member, and its unreadable parts, holding one record at a time."""
    buffer, at, wanted = bytearray(), 0, 0
    for out, _, _ in _unpacked(data, start):
        buffer += out
        size -= len(out)
        while at < len(buffer) and (len(buffer) >= wanted or not size):
            try:
                at, record = _record(buffer, at)
                yield record
            except ValueError as e:
                # A record may go on in the next piece, but not past the member's end.
                if isinstance(e, _CutOff) and size and e.end <= len(buffer) + size:
                    wanted = max(e.end, len(buffer) + 1)
                    break
                found = _VERSION.search(buffer, at + 1)
                # A version line may be cut in two by the end of the piece.
                at = found.start() if found else len(buffer) if not size else max(at + 1, len(buffer) - 9)
                yield {"problem": str(e)}
                wanted = len(buffer) + 1 if size and not found else 0
        del buffer[:at]
        wanted, at = max(0, wanted - at), 0


def salvage(data: bytes | memoryview) -> Iterator[dict]:
    """All readable records of an archive file and its gaps.

    Plain records and compressed members may follow each other in any order.  After a failed check,
    the next member or version line that can be read is searched for; what a damaged member holds
    before its fault is read too.  Every byte belongs to a record, a member or a gap; neighbouring
    gaps are one.  Gaps have a ``problem``.  Offsets and lengths are those in the file, for
    compressed records and gaps their member's.  ``verified`` tells whether a digest vouches for the
    payload: without one, a record of a damaged member may hold wrong bytes.
    """
    gap = None
    for item in _salvage(memoryview(data).cast("B")):
        if "problem" in item and gap:
            gap["length"] = item["offset"] + item["length"] - gap["offset"]
        elif "problem" in item:
            gap = item
        else:
            if gap:
                yield gap
            gap = None
            yield item
    if gap:
        yield gap


def _salvage(data: memoryview) -> Iterator[dict]:
    at = 0
    while at < len(data):
        if data[at:at + len(_GZIP)] == _GZIP:
            size = 0
            for out, end, problem in _unpacked(data, at):
                size += len(out)
            if problem:
                # One that was cut short is often followed by a sound one, before the fault shows.
                end = _next_start(data, at + 1)
            place = {"offset": at, "length": end - at}
            yield from (r | place for r in _member_records(data, at, size))
            if problem:
                yield {"problem": problem} | place
        else:
            try:
                end, record = _record(data, at)
            except ValueError as e:
                end, record = _next_start(data, at + 1), {"problem": str(e)}
            yield record | {"offset": at, "length": end - at}
        at = end


_FIELDS = {"offset": pa.int64(), "length": pa.int64(), "problem": pa.string(), "record_id": pa.string(),
           "record_type": pa.string(), "refers_to": pa.string(), "target_uri": pa.string(),
           "payload_digest": pa.string(), "payload_bytes": pa.int64(), "verified": pa.bool_(),
           "payload": pa.binary()}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Records and quarantined gaps (rows with a ``problem``) of all archive files in ``folder``.

    Columns: path, offset, length, problem, record_id, record_type, refers_to, target_uri,
    payload_digest, payload_bytes (of the full payload, for revisits too), verified and payload, which
    is null unless ``payloads``.  A file, which must be smaller than 2 GB, is held as it is stored; of
    what is unpacked from it, only a few records are held at a time.
    """
    def batch(path: str, items: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([path] * len(items), pa.string())]
            + [pa.array([i.get(n) for i in items], t) for n, t in _FIELDS.items()], names=["path", *_FIELDS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for path, content in zip(files.column("path").to_pylist(), files.column("content")):
                items, held = [], 0
                for item in salvage(content.as_buffer() or b""):
                    held += len(item.get("payload", b"")) + 200
                    if not payloads:
                        item.pop("payload", None)
                    items.append(item)
                    if held > _HANDED_ON:
                        yield batch(path, items)
                        items, held = [], 0
                yield batch(path, items)

    return map_batches(
        spark.read.format("binaryFile").load(folder).select("path", "content"), run,
        "path string, offset long, length long, problem string, record_id string, record_type string, "
        "refers_to string, target_uri string, payload_digest string, payload_bytes long, verified boolean, "
        "payload binary")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the shared folder and read the records back: one row per page.

    Columns: page_id, payload_bytes, payload_digest, record_type and refers_to (a page_id).
    """
    spark = pages.sparkSession
    folder = shared_dir(spark, "fieldops", "archives", uuid.uuid4().hex)
    write_archives(pages, folder)
    kind = pages.schema["page_id"].dataType
    page = lambda c: F.nullif(F.regexp_extract(c, "^<urn:page:(.*)>$", 1), F.lit("")).cast(kind)
    return read_archives(spark, folder, payloads=False).filter("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
