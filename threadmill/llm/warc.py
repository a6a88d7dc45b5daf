"""Web pages as WARC archives: a writer with revisit records and a splittable reader.

Every record is a gzip member of its own.  The reader cuts archives into byte ranges, one task
each: a task looks for the gzip magic from the start of its range, takes a candidate for a
record when its decoded head is a WARC header, and owns the records that start inside its
range, reading the last one to its end.  So a large archive is read by many tasks, each in
memory bounded by one record.

Results: a null page counts as empty.  Of pages with equal payloads, those with the smallest
page id are stored in full (``response``) and the others refer to it (``revisit``); a page whose
id is null is the smallest only among its like.  An empty table gives no archive and no rows.
Extra columns are not stored.  Only archives that a finished task reported are read, so the
leftovers of lost executors do no harm.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.files import open_input, open_output
from threadmill.session import cut_lineage

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 32 << 20
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def record_bytes(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit that holds the HTTP header only."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "urn:unknown")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {IDENTICAL_PAYLOAD}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(
    df: DataFrame,
    folder: str,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record per page; return the archives' ``path`` and ``length``.

    Payloads of at least ``revisit_bytes`` bytes are stored once; ``date`` is the capture date
    written to every record.
    """
    pages = df.select(
        F.col(page_id).alias("page_id"),
        F.col(url).alias("url"),
        F.coalesce(F.col(html), F.lit("")).alias("html"),
        F.sha1(F.coalesce(F.col(html), F.lit("")).cast("binary")).alias("digest"),
    )
    first = pages.groupBy("digest").agg(F.min("page_id").alias("first"))
    revisit = ~F.col("page_id").eqNullSafe(F.col("first")) & (F.octet_length("html") >= revisit_bytes)
    records = pages.join(first, "digest").select("page_id", "url", "html", F.when(revisit, F.col("first")).alias("to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, length = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for row in range(batch.num_rows):
                page, address, text, to = (batch.column(i)[row].as_py() for i in range(4))
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                packed = packer.compress(record_bytes(page, address, text.encode(), to, date)) + packer.flush()
                out = out or open_output(path)
                out.write(packed)
                length += len(packed)
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "length": [length]})

    return cut_lineage(records.mapInArrow(run, "path string, length long"), "archives")


def members(source, start: int, end: int) -> Iterator[bytes]:
    """The decoded WARC members that start in ``start <= position < end`` of a file."""
    source.seek(start)
    data, at = b"", start  # ``data`` holds the file's bytes from position ``at``

    def more() -> bool:
        nonlocal data
        chunk = source.read(CHUNK_BYTES)
        data += chunk
        return bool(chunk)

    more()
    while True:
        found = data.find(MAGIC)
        while found < 0 and at + len(data) - 2 < end:
            at, data = at + max(0, len(data) - 2), data[-2:]
            if not more():
                return
            found = data.find(MAGIC)
        if found < 0 or at + found >= end:
            return
        at, data = at + found, data[found:]
        unpacker, parts, head, chunk = zlib.decompressobj(31), [], b"", data
        try:
            while chunk:
                parts.append(unpacker.decompress(chunk))
                # A read may end anywhere in a member: its first bytes can come in several parts.
                head += parts[-1][: 5 - len(head)]
                if unpacker.eof or (len(head) == 5 and head != b"WARC/"):
                    break
                chunk = source.read(CHUNK_BYTES)
            record = b"".join(parts)
        except zlib.error:
            record = b""
        if unpacker.eof and record.startswith(b"WARC/"):
            yield record
            at, data = source.tell() - len(unpacker.unused_data), unpacker.unused_data
            if not data and not more():
                return
        else:
            # Not a record: look on behind this magic.
            source.seek(at + 3)
            at, data = at + 3, b""
            if not more():
                return


def _field(head: str, name: str) -> str | None:
    found = re.search(rf"^{name}: *(.*?)\r?$", head, re.M | re.I)
    return found[1].strip("<>") if found else None


def parse_record(record: bytes) -> tuple:
    """The columns of ``RECORD_SCHEMA``; a stored payload must match its digest."""
    head, _, block = record.partition(b"\r\n\r\n")
    head = head.decode("utf-8", "replace")
    http, _, payload = block[: int(_field(head, "Content-Length"))].partition(b"\r\n\r\n")
    kind, digest = _field(head, "WARC-Type"), _field(head, "WARC-Payload-Digest")
    digest = digest and digest.removeprefix("sha1:")
    if kind == "response":
        if digest and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
            raise ValueError(f"{_field(head, 'WARC-Record-ID')}: the payload does not match its digest")
        size = len(payload)
    else:
        size, payload = int(_field(http.decode("latin-1"), "Content-Length") or 0), None
    names = ("WARC-Record-ID", "WARC-Target-URI", "WARC-Refers-To")
    record_id, uri, refers_to = (_field(head, n) for n in names)
    return record_id, kind, uri, refers_to, digest, size, payload


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of archives given by ``path`` and ``length``, one row each.

    Archives of other writers can be listed with Spark's ``binaryFile`` source.
    """
    schema = pa.schema(
        [(n, t) for n, t in zip(
            ("record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload"),
            (*[pa.string()] * 5, pa.int64(), pa.binary()), strict=True,
        )]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, end in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                rows, size = [], 0
                with open_input(path) as source:
                    for record in members(source, start, end):
                        rows.append(parse_record(record))
                        size += len(record)
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)],
                                schema=schema,
                            )
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema
                    )

    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")))
    splits = archives.where("length > 0").select("path", "length", starts.alias("start"))
    splits = splits.select("path", "start", F.least(F.col("start") + split_bytes, "length").alias("end"))
    return splits.repartition(max(1, splits.count()), "path", "start").mapInArrow(run, RECORD_SCHEMA)
