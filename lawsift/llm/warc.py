"""Write web pages as WARC archives and read archives back, damaged ones included.

The reader salvages: a record must start with a version line, carry a valid length, end
where its length says and match its payload digest. Where a check fails, the reader looks
for the next version line (or, in compressed archives, the next gzip member) that starts
a valid record, goes on from there, and reports the skipped bytes as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import sys
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_END = "\r\n\r\n"
VERSION = b"WARC/1.1"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

# An archive is read whole, so its size is bounded. Records that are too large for as many as
# MAX_RECORDS in a file go to files with an eighth of that number, and so on.
MAX_RECORDS = 4096
MAX_ARCHIVE_BYTES = 256 << 20
_STEP = 8

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = b"\x1f\x8b\x08"

ARCHIVE_SCHEMA = """
    archive string, start long, length long, kind string, reason string, record_type string,
    record_id string, refers_to string, target_uri string, payload_digest string,
    payload_bytes long, payload binary
"""


def sha1_base32(payload: Column) -> Column:
    """Upper-case base32 of a payload's SHA-1: 160 bits as 32 characters of 5 bits."""
    digest = F.sha1(payload)
    characters = []
    for group in range(8):
        bits = F.conv(F.substring(digest, 5 * group + 1, 5), 16, 10).cast("int")
        for shift in (15, 10, 5, 0):
            characters.append(F.substring(F.lit(BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1)))
    return F.concat(*characters)


def plan_records(pages: DataFrame, work_dir: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Decide which pages are stored in full and which refer to an equal one.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored and null
    html counts as empty. Of the pages whose payloads are equal and have at least
    ``min_revisit_bytes`` bytes, the one with the largest ``page_id`` is the response and
    the others revisit it. Every input row gives one record; rows that repeat the
    response's ``page_id`` and payload are responses as well.

    Only payloads that occur more than once need a decision. Their digests are written to
    ``work_dir``, a new folder on shared storage, so that Spark knows how many there are
    and moves the payloads of all pages only if there are very many.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    digest = F.when(F.octet_length("payload") >= min_revisit_bytes, F.sha1("payload"))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    (
        rows.select("page_id", digest.alias("sha"))
        .where("sha is not null")
        .groupBy("sha")
        .agg(F.max("page_id").alias("response_id"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1")
        .select("sha", "response_id")
        .write.parquet(f"{work_dir}/repeated")
    )
    repeated = pages.sparkSession.read.parquet(f"{work_dir}/repeated")
    revisit = F.coalesce(F.col("response_id") != F.col("page_id"), F.col("response_id").isNotNull())
    return (
        rows.withColumn("sha", digest)
        .join(repeated, "sha", "left")
        .select("page_id", "url", "payload", F.when(revisit, F.col("response_id")).alias("refers_to"))
    )


def _identifier(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("null")), F.lit(">"))


def _uri(url: Column) -> Column:
    """A url that cannot break a header line: white space is percent-encoded."""
    for character, code in ((" ", "%20"), ("\t", "%09"), ("\n", "%0A"), ("\r", "%0D")):
        url = F.replace(url, F.lit(character), F.lit(code))
    return url


def _files_by_size(records: DataFrame, max_records: int, max_bytes: int) -> list[tuple[int, Column]]:
    """Numbers of records for a file, each with the condition on the records that it suits."""
    # A character of the url takes up to four bytes, or three if percent-encoded.
    stored = F.when(F.col("refers_to").isNull(), F.octet_length("payload")).otherwise(0).cast("long")
    size = stored + 3 * F.coalesce(F.octet_length("url"), F.lit(0)) + 1024
    counts = [max_records]
    while counts[-1] > 1:
        counts.append(max(counts[-1] // _STEP, 1))
    fits = F.lit(counts[-1])
    for n in reversed(counts[:-1]):
        fits = F.when(size * n <= max_bytes, n).otherwise(fits)
    found = sorted(records.select(fits.alias("n")).distinct().collect())
    return [(n, fits == n) for (n,) in found] or [(max_records, F.lit(True))]


def write_archives(
    records: DataFrame,
    path: str,
    date: str = "2000-01-01T00:00:00Z",
    max_records: int = MAX_RECORDS,
    max_bytes: int = MAX_ARCHIVE_BYTES,
) -> str:
    """Write planned records as WARC files in folders under ``path``.

    A file has at most ``max_records`` records and ``max_bytes`` bytes, unless a single
    record is larger. Records of similar size share files; each size that occurs is one pass.

    Spark's text writer puts the bytes down: each row is a record without the two line
    ends that close it, and those are the writer's line separator. So archives go through
    the same commit as any table, on any file system, and survive lost tasks.
    """
    payload, revisit = F.col("payload"), F.col("refers_to").isNotNull()
    body = F.when(revisit, F.lit(b"")).otherwise(F.concat(F.lit(HTTP_HEAD).cast("binary"), payload))
    lines = [
        F.lit(VERSION.decode()),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _identifier(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), _uri(F.col("url"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), sha1_base32(payload)),
        F.concat(F.lit("WARC-Payload-Length: "), F.octet_length(payload).cast("string")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _identifier(F.col("refers_to")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    ]
    head = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))  # absent lines are null and left out
    record = F.concat(head.cast("binary"), body).cast("string").alias("value")
    for n, suits in _files_by_size(records, max_records, max_bytes):
        writer = records.where(suits).select(record).write.option("lineSep", RECORD_END)
        writer.option("maxRecordsPerFile", n).text(f"{path}/by-{n}")
    return path


class Part(NamedTuple):
    """A record, or a gap of bytes in which no valid record was found."""

    start: int
    length: int
    kind: str
    reason: str | None = None
    headers: dict[str, str] | None = None
    payload: bytes = b""


class Damaged(ValueError):
    """The bytes at a position are not a valid record; the next one can start at ``after``, if that is known."""

    def __init__(self, reason: str, after: int | None = None):
        super().__init__(reason)
        self.after = after


def parse_record(data: bytes, at: int) -> tuple[Part, int]:
    """The record that starts at ``at`` and the position after it; ``Damaged`` if a check fails."""
    line = _VERSION_LINE.match(data, at)
    if not line:
        raise Damaged("no version line")
    head_end = data.find(b"\r\n\r\n", line.end() - 2)
    if head_end < 0:
        raise Damaged("unfinished header")
    headers = {}
    for item in data[line.end() : head_end].split(b"\r\n"):
        name, colon, value = item.decode("utf-8", "replace").partition(":")
        if item and not colon:
            raise Damaged("malformed header line")
        headers[name.strip().lower()] = value.strip()
    size = headers.get("content-length", "")
    if not (size.isascii() and size.isdigit()):
        raise Damaged("no valid length")
    begin = head_end + 4
    end = begin + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("record does not end where its length says")
    payload = data[begin:end]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if algorithm == "sha1" and headers.get("warc-type") != "revisit":
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            # Where another record follows, the length was right, and what the payload holds is no record.
            bounded = end + 4 == len(data) or _VERSION_LINE.match(data, end + 4)
            raise Damaged("payload does not match its digest", end + 4 if bounded else None)
    return Part(at, end + 4 - at, "record", None, headers, payload), end + 4


def read_plain(data: bytes) -> Iterator[Part]:
    """Records and gaps of an uncompressed archive; together they cover every byte."""
    at = gap = 0
    reason = None
    while at < len(data):
        try:
            part, after = parse_record(data, at)
        except Damaged as failed:
            reason = reason or str(failed)
            following = _VERSION_LINE.search(data, failed.after or at + 1)
            at = following.start() if following else len(data)
            continue
        if at > gap:
            yield Part(gap, at - gap, "gap", reason)
        yield part
        at = gap = after
        reason = None
    if at > gap:
        yield Part(gap, at - gap, "gap", reason)


def _inflate(data: bytes, at: int, block: int = 1 << 16) -> tuple[bytes, int]:
    """The content of the gzip member at ``at`` and the position after it."""
    member, content = zlib.decompressobj(wbits=31), []
    while not member.eof:
        if at >= len(data):
            raise Damaged("unfinished gzip member")
        content.append(member.decompress(data[at : at + block]))
        at += block
    return b"".join(content), min(at, len(data)) - len(member.unused_data)


def read_members(data: bytes) -> Iterator[Part]:
    """Records and gaps of an archive with one gzip member per record.

    Positions are those of the compressed bytes. A member whose checksum fails, or that
    holds no valid record, is skipped up to the next one that does.
    """
    at = gap = 0
    reason = None
    while at < len(data):
        try:
            content, after = _inflate(data, at)
            parts = list(read_plain(content))
            if not any(p.kind == "record" for p in parts):
                raise Damaged(parts[0].reason if parts else "empty gzip member")
        except (zlib.error, Damaged) as failed:
            reason = reason or str(failed)
            following = data.find(_GZIP_MAGIC, at + 1)
            at = following if following >= 0 else len(data)
            continue
        if at > gap:
            yield Part(gap, at - gap, "gap", reason)
        for part in parts:
            yield part._replace(start=at, length=after - at)
        at = gap = after
        reason = None
    if at > gap:
        yield Part(gap, at - gap, "gap", reason)


def read_archive(data: bytes) -> Iterator[Part]:
    """Records and gaps of an archive; a plain and a compressed one are told apart by their bytes."""
    first_member, first_line = data.find(_GZIP_MAGIC), _VERSION_LINE.search(data)
    compressed = first_member >= 0 and (not first_line or first_member < first_line.start())
    return read_members(data) if compressed else read_plain(data)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records (``kind = 'record'``) and quarantined gaps (``kind = 'gap'``) of all archives in ``path``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload; for a revisit,
    which stores none, they come from its headers. With ``payloads=False`` the payloads
    are checked but not returned. One archive is read at a time, so memory is bounded by
    the largest archive. An empty folder or file gives no rows.
    """

    def rows(archive: str, data: bytes) -> Iterator[tuple]:
        for p in read_archive(data):
            h = p.headers or {}
            size, digest = None, None
            if p.kind == "record":
                revisit = h.get("warc-type") == "revisit"
                stated = h.get("warc-payload-length", "")
                size = (int(stated) if stated.isdigit() else None) if revisit else len(p.payload)
                digest = (
                    h.get("warc-payload-digest", "").rpartition(":")[2] or None
                    if revisit
                    else base64.b32encode(hashlib.sha1(p.payload).digest()).decode()
                )
            yield (
                archive, p.start, p.length, p.kind, p.reason, h.get("warc-type"), h.get("warc-record-id"),
                h.get("warc-refers-to"), h.get("warc-target-uri"), digest, size, p.payload if payloads else None,
            )

    names = [f.split()[0] for f in ARCHIVE_SCHEMA.split(",")]
    kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 7, pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names
            )

        for files in batches:
            for i in range(files.num_rows):
                found, held = [], 0
                for row in rows(files.column(0)[i].as_py(), files.column(1)[i].as_py()):
                    found.append(row)
                    held += len(row[-1] or b"") + 200
                    if held > 8 << 20:
                        yield batch(found)
                        found, held = [], 0
                if found:
                    yield batch(found)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(run, ARCHIVE_SCHEMA)


def log_archives(spark: SparkSession, path: str, log: str) -> DataFrame:
    """Read all archives in ``path`` once and log what they hold to the table ``log``, without payloads.

    Records and quarantined gaps are partitions of it (``kind``), so gaps can be looked up at
    any time: archive, position, length and reason. Returns the table.
    """
    read_archives(spark, path, payloads=False).drop("payload").write.partitionBy("kind").parquet(log)
    schema = ARCHIVE_SCHEMA.replace("payload_bytes long, payload binary", "payload_bytes long")
    return spark.read.schema(schema).parquet(log)


def page_of(identifier: Column) -> Column:
    """The page id in a record's identifier; null if it names none."""
    return F.nullif(F.regexp_extract(identifier, r"^<urn:page:(-?[0-9]+)>$", 1), F.lit("")).cast("long")
