"""WARC archives written by Spark, and a reader that salvages damaged ones."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_URI = "urn:page:"
_SLOTS = 16
_HEX32, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column: every 5 hex digits are 4 letters."""
    digits = F.sha1(payload)
    letters = [F.lpad(F.conv(F.substring(digits, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*letters), _HEX32, _BASE32)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   compression: str = "none") -> None:
    """Write one WARC record per page into a new ``folder``.

    Of the pages with equal payloads of at least ``min_revisit_bytes`` bytes the one
    with the smallest id becomes a response record; the others become revisit records
    without a payload that name it.  A null payload is empty, a page with a null id is
    a response of its own.  Rows that repeat both id and payload of the response are
    responses too.  ``compression`` is ``none`` or ``gzip``, which packs every record by
    itself, so that damage to one leaves the others readable.
    """
    if compression not in ("none", "gzip"):
        raise ValueError(f"compression must be 'none' or 'gzip', got {compression!r}")
    page = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(payload_col, F.lit("")).alias("payload"))
    page = page.withColumn("digest", base32_sha1(F.col("payload").cast("binary")))
    long_enough = F.octet_length("payload") >= min_revisit_bytes
    repeated = (page.where(long_enough).groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                .where(F.col("first") < F.col("last")).select("digest", "first"))
    # a payload that very many pages share is dealt over several tasks
    repeated = repeated.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(_SLOTS - 1))))
    page = (page.withColumn("slot", F.coalesce(F.pmod(F.xxhash64("id"), F.lit(_SLOTS)), F.lit(0)).cast("int"))
            .join(repeated, ["digest", "slot"], "left")
            .withColumn("revisit", F.coalesce(long_enough & (F.col("id") > F.col("first")), F.lit(False))))
    records = page.select(_record(date))
    if compression == "gzip":
        packed = records.select(F.col("value").cast("binary")).mapInArrow(_pack, "value binary")
        records, end = packed.select(F.col("value").cast("string")), "\0"
    else:
        end = "\r\n"
    records.write.option("lineSep", end).text(folder)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member without its last byte, a zero that Spark writes as the end of the line.

    The byte is the highest of the record's length.  Where that isn't zero, from 16 MB on,
    an empty member follows, whose length is.
    """
    for batch in batches:
        members = []
        for record in batch.column(0):
            member = gzip.compress(record.as_py() + b"\r\n", 6, mtime=0)
            members.append((member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0))[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])


def _record(date: str) -> Column:
    def field(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value.cast("string"), F.lit("\r\n"))

    length = F.octet_length("payload")
    clean_url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    head = [
        F.lit("WARC/1.0\r\n"),
        field("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.coalesce(field("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_URI}"), F.col("id").cast("string"), F.lit(">"))), F.lit("")),
        F.when(F.col("revisit"), field("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_URI}"), F.col("first").cast("string"), F.lit(">")))).otherwise(""),
        F.coalesce(field("WARC-Target-URI", clean_url), F.lit("")),
        field("WARC-Date", date),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        field("Payload-Length", length),
        field("Content-Type", "text/html; charset=utf-8"),
        field("Content-Length", F.when(F.col("revisit"), 0).otherwise(length)),
    ]
    return F.concat(*head, F.lit("\r\n"), F.when(F.col("revisit"), "").otherwise(F.col("payload")), F.lit("\r\n")).alias("value")


class Found(NamedTuple):
    """A record, or a gap of bytes that belong to no valid record."""

    start: int
    end: int
    fields: dict[str, str]
    payload: bytes
    problem: str | None


_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = b"\x1f\x8b\x08"


def _parse(data: bytes, start: int) -> Found:
    """The record at ``start``, or why there is none."""
    def bad(problem: str) -> Found:
        return Found(start, start, {}, b"", problem)

    if not (version := _VERSION.match(data, start)):
        return bad("no version line")
    head = data.find(b"\r\n\r\n", start)
    if head < 0:
        return bad("header without end")
    lines = data[version.end():head].decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not re.fullmatch(r"\d{1,18}", fields.get("content-length", ""), re.ASCII):
        return bad("no content length")
    end = head + 4 + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        return bad("wrong content length")
    payload = data[head + 4:end]
    wanted = fields.get("warc-payload-digest", "")
    if fields.get("warc-type") != "revisit" and wanted.startswith("sha1:") and wanted != "sha1:" + digest_of(payload):
        return bad("wrong digest")
    return Found(start, end + 4, fields, payload, None)


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def salvage(data: bytes) -> Iterator[Found]:
    """Records of a plain or gzip archive in order, with a gap for bytes that fail.

    After a failed check the search goes on at the next version line, or the next
    gzip member, that starts a valid record.  The parts cover all bytes once; in a
    gzip archive, offsets of damaged members are those of the packed bytes, and those of
    records count from the start of their member.
    """
    if data.startswith(_MEMBER):
        yield from _salvage_members(data)
        return
    at = 0
    while at < len(data):
        found = _parse(data, at)
        if found.problem:
            later = (_parse(data, m.start()) for m in _VERSION.finditer(data, at + 1))
            following = next((f for f in later if not f.problem), None)
            yield found._replace(end=following.start if following else len(data))
            if not following:
                return
            found = following
        yield found
        at = found.end


def _unpack(data: bytes, start: int) -> tuple[bytes, int, str | None]:
    """What a gzip member holds, as far as it can be read, its end and its problem."""
    engine, out, at = zlib.decompressobj(31), [], start
    try:
        while at < len(data) and not engine.eof:
            out.append(engine.decompress(data[at:at + 65536]))
            at += 65536
    except zlib.error as error:
        return b"".join(out), start, str(error)
    if not engine.eof:
        return b"".join(out), start, "member without end"
    return b"".join(out), min(at, len(data)) - len(engine.unused_data), None


def _salvage_members(data: bytes) -> Iterator[Found]:
    at = 0
    while at < len(data):
        content, end, problem = _unpack(data, at) if data.startswith(_MEMBER, at) else (b"", at, "no gzip member")
        records = list(salvage(content)) if content else []
        if not problem:
            yield from records
            at = end
            continue
        yield from (r for r in records if not r.problem)
        end = data.find(_MEMBER, at + 1)
        while end >= 0 and _unpack(data, end)[2]:
            end = data.find(_MEMBER, end + 1)
        end = len(data) if end < 0 else end
        yield Found(at, end, {}, b"", problem)
        at = end


_SCHEMA = pa.schema([("archive", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("problem", pa.string()),
                     ("record_type", pa.string()), ("page_id", pa.int64()), ("refers_to", pa.int64()),
                     ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("payload", pa.binary())])
_COLUMNS = ("archive string, start long, end long, problem string, record_type string, page_id long, refers_to long, "
            "url string, payload_bytes long, payload_digest string, payload binary")


def _page_number(uri: str | None) -> int | None:
    number = re.fullmatch(rf"<{RECORD_URI}(-?\d+)>", uri or "", re.ASCII)
    return int(number[1]) if number else None


def _row(archive: str, found: Found, with_payload: bool) -> tuple:
    if found.problem:
        return (archive, found.start, found.end, found.problem, *[None] * 7)
    fields, revisit = found.fields, found.fields.get("warc-type") == "revisit"
    size = int(fields.get("payload-length", 0)) if revisit else len(found.payload)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else digest_of(found.payload)
    return (archive, found.start, found.end, None, fields.get("warc-type"), _page_number(fields.get("warc-record-id")),
            _page_number(fields.get("warc-refers-to")), fields.get("warc-target-uri"), size, digest,
            found.payload if with_payload and not revisit else None)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record and every quarantined gap of the archives in ``folder``.

    Rows of records have a null ``problem``; rows of gaps say what failed first and
    which bytes were passed over.  A revisit has the length and digest of the full
    payload but not the payload.  A task holds one archive at a time, so archives of
    up to about a gigabyte, the usual size, need executors with a few times that.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(*batch.columns, strict=True):
                rows, size = [], 0
                for found in salvage(content.as_py()):
                    rows.append(_row(archive.as_py(), found, with_payload))
                    size += 500 + len(found.payload) * with_payload
                    if size > 8_000_000:
                        yield _batch(rows)
                        rows, size = [], 0
                yield _batch(rows)

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content")
    return files.mapInArrow(read, _COLUMNS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(_SCHEMA)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA, strict=True)], schema=_SCHEMA)
