"""Web archives (WARC 1.1) written from and read back into a table of payload chunks.

A payload of any size travels as rows of ``(record_id, chunk_no, data)``, each with the
number of bytes and the SHA-256 digest of the payload so far, so no step holds more than
a chunk of it beside the input row.  Payloads met before are stored as revisit records.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorestream.llm.common import staged
from scorestream.llm.files import open_input, open_output
from scorestream.session import scratch_dir

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKS = pa.schema(
    [("record_id", pa.int64()), ("chunk_no", pa.int64()), ("data", pa.binary()), ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("last", pa.bool_())]
)


def payload_chunks(pages: DataFrame, chunk_bytes: int = 1 << 18) -> DataFrame:
    """The payloads of ``pages(record_id, payload)`` in rows of up to ``chunk_bytes``.

    Columns: ``record_id, chunk_no, data, bytes_so_far, digest_so_far, last``.  A null
    payload is empty, and an empty one has a single chunk without data.
    """

    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for record_id, payload in zip(batch["record_id"].to_pylist(), batch["payload"]):
                data = memoryview(payload.as_buffer() or b"")
                digest = hashlib.sha256()
                for number, start in enumerate(range(0, max(1, len(data)), chunk_bytes)):
                    part = data[start : start + chunk_bytes]
                    digest.update(part)
                    end = start + len(part)
                    rows.append((record_id, number, part.tobytes(), end, digest.hexdigest(), end == len(data)))
                    held += len(part)
                    if held >= 16 * chunk_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), _CHUNKS.types)], schema=_CHUNKS)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), _CHUNKS.types)], schema=_CHUNKS)

    return pages.select("record_id", F.col("payload").cast("binary")).mapInArrow(
        chunked, "record_id long, chunk_no long, data binary, bytes_so_far long, digest_so_far string, last boolean"
    )


def revisits(chunks: DataFrame, min_bytes: int = 100) -> DataFrame:
    """``(record_id, payload_bytes, payload_digest, refers_to)`` per record.

    Of records with equal payloads of at least ``min_bytes``, all but the one with the
    smallest id refer to that one; for every other record ``refers_to`` is null.
    """
    whole = staged(
        chunks.where("last").selectExpr("record_id", "bytes_so_far as payload_bytes", "digest_so_far as payload_digest"), "warc-digests"
    )
    large = F.col("payload_bytes") >= min_bytes
    first = staged(whole.where(large).groupBy("payload_digest").agg(F.min("record_id").alias("first")), "warc-first")
    earlier = F.when(large & (F.col("first") < F.col("record_id")), F.col("first"))
    return whole.join(first, "payload_digest", "left").select("record_id", "payload_bytes", "payload_digest", earlier.alias("refers_to"))


def _head(row: dict, stamp: str) -> bytes:
    """The record's own header, and the HTTP header that opens its block."""
    revisit, size = row["refers_to"] is not None, row["payload_bytes"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    target = "".join(c for c in row["url"] or "" if c > " ") or f"urn:page:{row['record_id']}"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{row['record_id']}>",
        f"WARC-Date: {stamp}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{row['payload_digest']}",
        *([f"WARC-Refers-To: <urn:page:{row['refers_to']}>", f"WARC-Profile: {_PROFILE}"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else size)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    min_bytes: int = 100,
    chunk_bytes: int = 1 << 18,
    file_bytes: int = 1 << 30,
    written_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Writes one record per page to gzipped archives and returns their paths (``path``).

    Records are ``response``, or ``revisit`` where an equal payload of ``min_bytes`` or more
    has a smaller id.  A file ends with the record that takes it to ``file_bytes`` of
    payload.  Files of failed task attempts are never listed.  Ids must be distinct and
    not null; a page without a URL is archived under its id.
    """
    folder = folder or scratch_dir(pages.sparkSession, "archives")
    stamp = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("long").alias("record_id"), F.col(url_col).alias("url"), F.col(payload_col).alias("payload"))
    chunks = payload_chunks(rows, chunk_bytes)
    facts = staged(revisits(chunks, min_bytes), "warc-records").join(rows.select("record_id", "url"), "record_id")
    needed = chunks.select("record_id", "chunk_no", "data", "last").join(facts, "record_id").where("refers_to is null or chunk_no = 0")

    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, file, path, size, record = TaskContext.get().partitionId(), None, "", 0, None
        for batch in batches:
            data = batch["data"]
            for at, row in enumerate(batch.drop_columns(["data"]).to_pylist()):
                opened = row["chunk_no"] == 0
                if opened:
                    if record:
                        record.write(b"\r\n\r\n")
                        record.close()
                    if file and size >= file_bytes:
                        file.close()
                        yield pa.RecordBatch.from_pydict({"path": [path]})
                        file, size = None, 0
                    if not file:
                        path = f"{folder}/{task:06d}-{uuid4().hex}.warc.gz"
                        file = open_output(path)
                    record = gzip.GzipFile(fileobj=file, mode="wb", compresslevel=1, mtime=0)
                    record.write(_head(row, stamp))
                if row["refers_to"] is None:
                    part = data[at].as_buffer()
                    record.write(memoryview(part))
                    size += len(part)
        if record:
            record.write(b"\r\n\r\n")
            record.close()
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    spread = needed.repartition("record_id").sortWithinPartitions("record_id", "chunk_no")
    return staged(spread.mapInArrow(archived, "path string"), "archive-list")


def _fields(file) -> dict[str, str]:
    """The header lines up to the next empty one."""
    found = {}
    while line := file.readline().rstrip(b"\r\n").decode():
        name, _, value = line.partition(":")
        found[name.lower()] = value.strip()
    return found


def archive_records(path: str, piece: int = 1 << 20) -> Iterator[dict]:
    """The records of one archive; payloads are read in pieces and only their digest is kept.

    Raises ``ValueError`` where a stored payload does not match its recorded digest.
    """
    with open_input(path) as raw, gzip.GzipFile(fileobj=raw, mode="rb") as file:
        while _line := file.readline():
            record = _fields(file)
            start = file.tell()
            file.readline()  # the HTTP status
            http = _fields(file)
            left, digest, size = int(record["content-length"]) - (file.tell() - start), hashlib.sha256(), 0
            while left and (part := file.read(min(piece, left))):
                digest.update(part)
                left, size = left - len(part), size + len(part)
            file.read(4)
            known = record["warc-payload-digest"].removeprefix("sha256:")
            revisit = record["warc-type"] == "revisit"
            if left or not revisit and digest.hexdigest() != known:
                raise ValueError(f"damaged record {record['warc-record-id']} in {path}")
            yield {
                "record_id": int(record["warc-record-id"].strip("<>").rpartition(":")[2]),
                "url": record["warc-target-uri"],
                "payload_bytes": int(http["content-length"]) if revisit else size,
                "payload_digest": known if revisit else digest.hexdigest(),
                "record_type": record["warc-type"],
                "refers_to": int(record["warc-refers-to"].strip("<>").rpartition(":")[2]) if revisit else None,
            }


def read_archives(paths: DataFrame) -> DataFrame:
    """One row per record of the archives in ``paths(path)``.

    Columns: ``record_id, url, payload_bytes, payload_digest, record_type, refers_to``.
    """
    kinds = pa.schema(
        [("record_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows = []
                for record in archive_records(path):
                    rows.append(record)
                    if len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    spread = paths.select("path").repartition(min(max(1, paths.count()), 10_000), "path")
    return spread.mapInArrow(read, "record_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")
