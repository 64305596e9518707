"""Web archives: a distributed writer with revisit records, and a salvage reader.

Archives follow the WARC 1.1 layout, one gzip member per record.  The reader
also takes uncompressed archives.  Every record is checked (compression
checksum, version line, declared length, payload digest).  Where a check
fails, the reader searches for the next member or version line that starts a
readable record, goes on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.session import full_uri, run_dir, stored

MEMBER = b"\x1f\x8b\x08"
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
#: What follows every record.
CLOSING = b"\r\n\r\n"
CHUNK = 1 << 20
#: What is read at the start of a record; a longer header is read on to its end.
HEADER_BYTES = 1 << 16
#: The end of a header, or the start of another record before it.
HEADER_END = re.compile(rb"\r\n\r\n|\r\nWARC/1\.[01]\r\n")

RECORD_SCHEMA = (
    "archive string, start long, end long, kind string, record_id string, refers_to string, "
    "target_uri string, payload_bytes long, payload_digest string, payload binary, problem string"
)


def mark_revisits(pages: DataFrame, key: str, uri: str, payload: str, min_bytes: int = 1000) -> DataFrame:
    """Choose which of several equal payloads is stored and which records refer to it.

    Returns ``record_id``, ``target_uri``, ``payload`` (null for revisits),
    ``payload_bytes``, ``payload_digest`` (hex SHA-1) and ``refers_to``.  Of equal
    payloads of at least ``min_bytes`` bytes the largest key is stored.  A null
    payload is an empty one.
    """
    content = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(
        F.col(key).alias("record_id"),
        F.col(uri).alias("target_uri"),
        content.alias("payload"),
        F.octet_length(content).cast("long").alias("payload_bytes"),
        F.sha1(content).alias("payload_digest"),
    )
    keepers = (
        rows.filter(F.col("payload_bytes") >= min_bytes)
        .groupBy(F.col("payload_digest").alias("same"))
        .agg(F.max("record_id").alias("keeper"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    refers = F.when(F.col("keeper") != F.col("record_id"), F.col("keeper"))
    return rows.join(keepers, F.col("payload_digest") == F.col("same"), "left").select(
        F.col("record_id").cast("string"),
        "target_uri",
        F.when(refers.isNull(), F.col("payload")).cast("binary").alias("payload"),
        "payload_bytes",
        "payload_digest",
        refers.cast("string").alias("refers_to"),
    )


def write_archives(records: DataFrame, folder: str | None = None, max_bytes: int = 1 << 28) -> DataFrame:
    """Write records (columns as from :func:`mark_revisits`) as ``.warc.gz`` files.

    Every task writes its own files below ``folder`` (a new folder in the shared
    work folder by default) and starts another after ``max_bytes``.  The result
    lists the finished files as ``archive``, ``records`` and ``bytes``.  File names
    are new for every attempt, so a task that is run again leaves no archive
    listed twice.  No rows give no archives.
    """
    spark = records.sparkSession
    target = full_uri(spark, folder or run_dir(spark, "archives"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pafs.FileSystem.from_uri(target)
        store.create_dir(path, recursive=True)
        name, out, count = "", None, 0
        finished = []

        def close() -> None:
            finished.append({"archive": f"{target}/{name}", "records": count, "bytes": out.tell()})
            out.close()

        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                out.write(member(record_bytes(row)))
                count += 1
                if out.tell() >= max_bytes:
                    close()
                    out = None
        if out is not None:
            close()
        if finished:
            yield pa.RecordBatch.from_pylist(finished)

    return stored(records.mapInArrow(write, "archive string, records long, bytes long"), "archive-lists")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the archives named in column ``archive``: one row per record or gap.

    ``kind`` is the record's type, or ``gap`` for quarantined bytes from ``start``
    to ``end``, whose cause is in ``problem``.  ``payload`` stays null without
    ``payloads``; digests and lengths are checked either way.  A revisit has
    the digest and length of the payload it refers to.
    """
    paths = archives.select("archive")
    tasks = max(1, paths.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, local = pafs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_file(local) as stream:
                    # Small records then share one read from storage.
                    for row in salvage(io.BufferedReader(stream, CHUNK), stream.size()):
                        if not payloads:
                            row["payload"] = None
                        rows.append(row | {"archive": path})
                        held += len(row.get("payload") or b"") + 500
                        if held > 16 * CHUNK:
                            yield as_batch(rows)
                            rows, held = [], 0
                if rows:
                    yield as_batch(rows)

    return paths.repartition(tasks).mapInArrow(read, RECORD_SCHEMA)


def gaps(records: DataFrame) -> DataFrame:
    """The quarantined byte ranges among the rows of :func:`read_archives`."""
    return records.filter(F.col("kind") == "gap").select("archive", "start", "end", "problem")


def as_batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [pair.split() for pair in RECORD_SCHEMA.split(", ")]
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, kinds[kind]) for name, kind in fields]))


def member(data: bytes) -> bytes:
    """One gzip member; the fastest level, since archives are written once and read in full."""
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record_bytes(row: dict) -> bytes:
    """A response record, or a revisit record holding only the response's HTTP header."""
    body = b"" if row["refers_to"] is not None else bytes(row["payload"] or b"")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % row["payload_bytes"] + body
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if row['refers_to'] is None else 'revisit'}",
        f"WARC-Record-ID: <urn:record:{row['record_id']}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Length: {len(block)}",
    ]
    if row["refers_to"] is not None:
        lines.append(f"WARC-Refers-To: <urn:record:{row['refers_to']}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    if row["target_uri"] is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", row["target_uri"]))
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


class Damaged(Exception):
    """A record failed a check; ``end`` is where the next record starts, if that is known."""

    def __init__(self, problem: str, end: int | None = None) -> None:
        super().__init__(problem)
        self.end = end


def salvage(stream: BinaryIO, size: int) -> Iterator[dict]:
    """Every readable record of an archive in order, and a row for every gap between them."""
    offset = 0
    while offset < size:
        try:
            row, end = read_record(stream, offset, size)
        except Damaged as damage:
            end = damage.end or next_start(stream, offset + 1, size)
            row = {"kind": "gap", "problem": str(damage)}
        yield row | {"start": offset, "end": end}
        offset = end


def next_start(stream: BinaryIO, offset: int, size: int) -> int:
    """The first offset from ``offset`` on where a record's first bytes can be read; the size if none."""
    while offset < size:
        stream.seek(offset)
        window = stream.read(CHUNK)
        for found in START.finditer(window):
            at = offset + found.start()
            stream.seek(at)
            head = stream.read(4096)
            if found[0] == MEMBER:
                try:
                    head = zlib.decompressobj(31).decompress(head, 64)
                except zlib.error:
                    continue
            if head.startswith(b"WARC/1."):
                return at
        if offset + len(window) >= size:
            break
        offset += len(window) - 16
    return size


def read_record(stream: BinaryIO, offset: int, size: int) -> tuple[dict, int]:
    """The checked record at ``offset`` and the offset after it."""
    stream.seek(offset)
    head = stream.read(HEADER_BYTES)
    if not head.startswith(MEMBER):
        data, length = whole_header(stream, head), None
    else:
        data, length = unpack(stream, head)
    if not data.startswith(b"WARC/1."):
        raise Damaged("no record starts here")
    cut = data.find(b"\r\n\r\n")
    if cut < 0:
        raise Damaged("no end of the record's header")
    fields = header_fields(data[:cut])
    if not fields.get("content-length", "").isdecimal():
        raise Damaged("no content length")
    until = cut + 4 + int(fields["content-length"])
    if length is None:
        end = offset + until
        if end > size:
            raise Damaged("the record is longer than the archive")
        stream.seek(offset)
        data = stream.read(until + 4)
        row, after = describe(fields, data[cut + 4 : until]), data[until:]
        sure = row["kind"] != "revisit" and fields.get("warc-payload-digest", "").startswith("sha1:")
        # Only the archive's end may cut the closing lines short; a matching digest also proves the length.
        if not sure and not CLOSING.startswith(after):
            raise Damaged("the record doesn't end where its length says")
        return row, end + len(after) - len(after.lstrip(b"\r\n"))
    end = offset + length
    if len(data) != until + 4:
        raise Damaged("the length differs from the declared one", end)
    return describe(fields, data[cut + 4 : until], end), end


def whole_header(stream: BinaryIO, data: bytes) -> bytes:
    """``data``, which starts a record, continued until the end of the record's header is in it."""
    parts, tail = [data], data
    while data.startswith(b"WARC/1.") and not HEADER_END.search(tail) and (chunk := stream.read(HEADER_BYTES)):
        parts.append(chunk)
        tail = tail[-12:] + chunk
    return b"".join(parts)


def unpack(stream: BinaryIO, chunk: bytes) -> tuple[bytes, int]:
    """The content of the gzip member that ``chunk`` starts, and the member's length."""
    packed, parts, length = zlib.decompressobj(31), [], 0
    while chunk:
        try:
            parts.append(packed.decompress(chunk))
        except zlib.error as error:
            raise Damaged(f"compressed data: {error}") from error
        length += len(chunk) - len(packed.unused_data)
        if packed.eof:
            return b"".join(parts), length
        chunk = stream.read(CHUNK)
    raise Damaged("the archive ends inside a member")


def header_fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def describe(fields: dict[str, str], block: bytes, end: int | None = None) -> dict:
    """A record's row; the payload is what follows the HTTP header, where there is one.

    ``end`` is where the next record starts, if that doesn't rest on the declared length.
    """
    kind = fields.get("warc-type", "unknown")
    http, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = header_fields(head)
    digest = hashlib.sha1(payload).hexdigest()
    name, _, stated = fields.get("warc-payload-digest", "").partition(":")
    if name == "sha1":
        try:
            stated = base64.b32decode(stated).hex() if len(stated) == 32 else stated.lower()
        except ValueError:
            raise Damaged("the payload digest can't be read", end) from None
        if kind != "revisit" and stated != digest:
            raise Damaged("the payload doesn't match its digest", end)
        digest = stated
    declared = http.get("content-length", "")
    return {
        "kind": kind,
        "record_id": bare(fields.get("warc-record-id")),
        "refers_to": bare(fields.get("warc-refers-to")),
        "target_uri": fields.get("warc-target-uri"),
        "payload_bytes": int(declared) if kind == "revisit" and declared.isdecimal() else len(payload),
        "payload_digest": digest,
        "payload": None if kind == "revisit" else payload,
    }


def bare(identifier: str | None) -> str | None:
    """A record identifier without its brackets and the prefix this writer gives."""
    return identifier and identifier.strip("<>").removeprefix("urn:record:")
