"""WARC archives of web pages: one gzip member per record, repeated payloads as revisits.

Each task writes one archive; a manifest lists them. The reader goes through an archive in
order, inflates it a block at a time, frames each record by its Content-Length and checks the
digest of every payload.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbench.llm.shards import new_shard, open_shard
from claimbench.session import output_dir

#: Bytes read from an archive at once, and bytes of payload handed on in one batch.
READ_BYTES, BATCH_BYTES = 1 << 18, 8 << 20
MANIFEST = "path string, n_records long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
DATE = "2026-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record. A revisit has only the HTTP headers, with the length of the payload left out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    if url is not None:
        headers.append(("WARC-Target-URI", "".join(url.split())))
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    deflate = zlib.compressobj(6, wbits=31)
    return deflate.compress(head.encode() + block + b"\r\n\r\n") + deflate.flush()


def members(read) -> Iterator[bytes]:
    """The inflated gzip members of a stream, one after another; ``read(n)`` gives its next bytes."""
    inflate, parts = zlib.decompressobj(wbits=31), []
    data = read(READ_BYTES)
    while data:
        parts.append(inflate.decompress(data))
        data = inflate.unused_data
        if inflate.eof:
            yield b"".join(parts)
            inflate, parts = zlib.decompressobj(wbits=31), []
        data = data or read(READ_BYTES)
    if any(parts):
        raise ValueError("the archive ends inside a record")


def headers_of(text: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in text.decode().split("\r\n")[1:])}


def page_of(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").rstrip(">")
    return int(digits) if digits else None


def parse_record(data: bytes) -> tuple:
    """Fields of one record in the order of ``RECORDS``; raises ValueError if it is damaged."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = headers_of(head)
    length = int(fields["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError(f"wrong length of record {fields.get('warc-record-id')}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"wrong digest of record {fields.get('warc-record-id')}")
    return (
        page_of(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"], page_of(fields.get("warc-refers-to")),
        int(headers_of(http)["content-length"]), digest, None if revisit else payload,
    )


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", date: str = DATE) -> DataFrame:
    """Write one record per row and return the manifest of the archives.

    The payload is the page's html in UTF-8; null counts as empty. Of rows with equal payloads,
    that with the largest id is stored as response and the others as revisits of it. Rows that
    repeat this id are responses too, and so are all rows of a payload that no row with an id
    has. Missing addresses are left out; white space in addresses is removed. Other columns are
    ignored. An empty table gives an empty manifest.
    """
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("payload"))
    rows = rows.withColumn("content", F.unhex(F.sha2("payload", 256)))
    # Only ids and digests are grouped; a payload that thousands of pages share is counted before the shuffle.
    repeated = rows.groupBy("content").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").select("content", "kept")
    marked = rows.join(repeated, "content", "left").select("page_id", "url", "payload", F.when(~F.col("kept").eqNullSafe(F.col("page_id")), F.col("kept")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, n = None, 0
        for batch in batches:
            for key, address, payload, refers_to in zip(*(column for column in batch.columns)):
                shard = shard or new_shard(folder, ".warc.gz")
                shard[2].write(record(key.as_py(), address.as_py(), payload.as_py().encode(), refers_to.as_py(), date))
                n += 1
        if shard:
            shard[2].close()
            yield pa.RecordBatch.from_pydict({"path": [shard[1]], "n_records": [n]})

    marked.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """Every record of the archives in ``manifest``; payload is null for revisits."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from read_archive(row["path"], row["n_records"])

    return manifest.repartitionByRange(max(1, manifest.count()), "path").mapInArrow(read, RECORDS)


def read_archive(path: str, n_records: int) -> Iterator[pa.RecordBatch]:
    """Records of one archive in batches; raises ValueError if it holds more or fewer than ``n_records``."""
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [field.split()[0] for field in RECORDS.split(", ")]
    found, size, seen = [], 0, 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

    with open_shard(path) as f:
        for data in members(f.read):
            found.append(parse_record(data))
            size, seen = size + len(data), seen + 1
            if size >= BATCH_BYTES:
                yield batch()
                found, size = [], 0
    if seen != n_records:
        raise ValueError(f"{path} holds {seen} records, not {n_records}")
    if found:
        yield batch()


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each record with its payload's size and digest."""
    manifest = write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), output_dir(spark, "archives"))
    return read_archives(manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
