"""Web archives (WARC 1.1, one gzip member per record), written and read in parallel.

An archive can be read from any byte: a task looks for the two magic bytes of a
gzip member in its byte range and tries to inflate what follows.  Only a member
whose text starts like a record is one, and it belongs to the task in whose range
it starts, wherever it ends.  So large archives are split like any other table.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

MAGIC = b"\x1f\x8b"
MIN_SHARED_BYTES = 1000
RANGE_BYTES = 32 * 2**20
READ_BYTES = 2**20
#: Bytes of records that a task hands over at once.
BATCH_BYTES = 8 * 2**20
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
                 "payload_bytes long, payload binary")
_CONTROL = re.compile(r"[\x00-\x20\x7f]")
_LAST_BYTE = b"\0"


# Writing ----------------------------------------------------------------------

def _member(data: bytes) -> bytes:
    """``data`` as a gzip member that ends in a zero byte.

    The last byte is the highest of the data's length.  Where it isn't zero, an empty member follows.
    """
    def packed(part: bytes) -> bytes:
        gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
        return gzip.compress(part) + gzip.flush()

    member = packed(data)
    return member if member.endswith(_LAST_BYTE) else member + packed(b"")


def _record(record_id: str, uri: str | None, digest: str, size: int, refers_to: str | None, payload: bytes,
            date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, which tells the payload's length, but no payload."""
    kind = "revisit" if refers_to else "response"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
            "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    if uri:
        head["WARC-Target-URI"] = _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", uri)
    if refers_to:
        head["WARC-Refers-To"] = f"<{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _members(date: str) -> Callable:
    def run(batches):
        for batch in batches:
            out, size = [], 0
            for row in zip(*batch.columns):
                member = _member(_record(*(value.as_py() for value in row), date))
                out.append(member[:-1])
                size += len(member)
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pydict({"member": pa.array(out, pa.binary())})
                    out, size = [], 0
            yield pa.RecordBatch.from_pydict({"member": pa.array(out, pa.binary())})
    return run


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url", html_col: str = "html",
               min_shared_bytes: int = MIN_SHARED_BYTES, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write every row of ``pages`` as a record of the new archive folder ``path``.

    Of rows with equal payloads of at least ``min_shared_bytes`` bytes, the one of largest id is stored as
    a response, and the others as revisits that refer to it.  Record ids are ``urn:page:<id>``.  Null pages have an empty
    payload; rows without an id are revisits too if another row holds their payload; rows repeated with the
    largest id are all responses.  ``date`` is the capture time that all records carry.  An empty table gives an
    archive without records.  Other columns play no part.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("string").alias("name"), F.col(id_col).alias("id"),
                        F.col(uri_col).cast("string").alias("uri"), F.sha1(payload).alias("digest"),
                        F.octet_length(payload).cast("long").alias("size"), payload.alias("payload"))
    large = rows.where(F.col("size") >= min_shared_bytes).select("id", "digest")
    shared = large.groupBy("digest").agg(F.max("id").alias("keeper"), F.count("*").alias("n")).where("n > 1")
    # Only ids and digests meet by digest, where one may be very frequent; pages are then looked up by their own id.
    revisits = (large.join(shared, "digest").where(~F.col("id").eqNullSafe(F.col("keeper")) & F.col("keeper").isNotNull())
                .select(F.col("id").alias("other_id"), F.col("digest").alias("other_digest"),
                        F.col("keeper").cast("string").alias("keeper")).distinct())
    same = F.col("id").eqNullSafe(F.col("other_id")) & (F.col("digest") == F.col("other_digest"))
    name = F.concat(F.lit("urn:page:"), F.coalesce("name", F.lit("")))
    records = rows.join(revisits, same, "left").select(
        name, "uri", "digest", "size", F.concat(F.lit("urn:page:"), "keeper"),
        F.when(F.col("keeper").isNull(), F.col("payload")))
    # Spark's text writer commits whole files and ends each row with the separator: here the member's last byte.
    (records.mapInArrow(_members(date), "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", _LAST_BYTE.decode()).text(path))


# Reading ----------------------------------------------------------------------

class _Window:
    """A file of which one stretch at a time is held in memory."""

    def __init__(self, file):
        self.file, self.start, self.data = file, 0, b""

    def at(self, place: int, least: int = 1) -> bytes:
        """Bytes from ``place`` on: ``least`` or more, unless the file ends before."""
        offset = place - self.start
        if not 0 <= offset <= len(self.data) - least:
            self.file.seek(place)
            self.start, self.data, offset = place, self.file.read(max(READ_BYTES, least)), 0
        return self.data[offset:] if offset else self.data


def _next_magic(window: _Window, place: int, end: int) -> int | None:
    """Where the first magic bytes at or after ``place`` and before ``end`` start."""
    while place < end and len(data := window.at(place, len(MAGIC))) >= len(MAGIC):
        if (found := data.find(MAGIC)) >= 0:
            return place + found if place + found < end else None
        place += len(data) - len(MAGIC) + 1
    return None


def _inflate(window: _Window, place: int) -> tuple[bytes, int] | None:
    """The record in the gzip member at ``place`` and where the member ends; None if no record starts there."""
    gzip, text, sure = zlib.decompressobj(31), [], False
    while not gzip.eof:
        data = window.at(place)
        if not data and not sure:
            return None
        if not data:
            raise ValueError("the archive ends inside a record")
        try:
            text.append(gzip.decompress(data))
        except zlib.error:
            if sure:
                raise
            return None
        place += len(data) - len(gzip.unused_data)
        if not sure and (gzip.eof or sum(map(len, text)) >= 5):
            text = [b"".join(text)]
            if not text[0].startswith(b"WARC/"):
                return None
            sure = True
    return b"".join(text), place


def record_texts(file, start: int, end: int) -> Iterator[bytes]:
    """The records of a gzipped archive whose members start from byte ``start`` up to before ``end``."""
    window, place = _Window(file), start
    while (place := _next_magic(window, place, end)) is not None:
        if record := _inflate(window, place):
            yield record[0]
            place = record[1]
        else:
            place += 1


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _digest(value: str | None) -> str | None:
    """A SHA-1 digest as archives write it, in lower-case hexadecimal digits."""
    kind, _, digits = (value or "").partition(":")
    if kind.lower() != "sha1":
        return None
    return base64.b32decode(digits.upper()).hex() if len(digits) == 32 else digits.lower()


def _parsed(text: bytes) -> dict:
    head, _, rest = text.partition(b"\r\n\r\n")
    warc = _headers(head)
    block = rest[:int(warc.get("content-length", 0))]
    http, payload = {}, block
    if warc.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = _headers(head)
    revisit = warc.get("warc-type") == "revisit"
    return {"record_id": warc.get("warc-record-id", "").strip("<>"), "record_type": warc.get("warc-type"),
            "target_uri": warc.get("warc-target-uri"), "refers_to": warc.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": _digest(warc.get("warc-payload-digest")),
            "payload_bytes": int(http.get("content-length", 0)) if revisit else len(payload),
            "payload": None if revisit else payload}


def _read_ranges(batches):
    schema = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
                        for name, kind in (field.split() for field in RECORD_SCHEMA.split(", "))])
    for batch in batches:
        for path, start, end in zip(*(column.to_pylist() for column in batch.columns)):
            system, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
            found, size = [], 0
            with system.open_input_file(name) as file:
                for text in record_texts(file, start, end):
                    found.append(_parsed(text))
                    size += len(text)
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found, size = [], 0
            yield pa.RecordBatch.from_pylist(found, schema)


def read_warc(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of all gzipped archives in ``path``, a folder or file that the executors reach.

    ``payload`` is what the page sent, null for revisits, whose ``payload_bytes`` and ``payload_digest`` (SHA-1 in
    hexadecimal digits, null if the record states none) describe the payload they repeat.  Archives are read in ranges of ``range_bytes``,
    each its own task's work.  A damaged record is an error; bytes between records are skipped.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)),
                                  F.lit(range_bytes).cast("long"))).alias("start")
    ranges = files.select("path", starts).select("path", "start", (F.col("start") + range_bytes).alias("end"))
    return (ranges.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path", "start")
            .mapInArrow(_read_ranges, RECORD_SCHEMA))
