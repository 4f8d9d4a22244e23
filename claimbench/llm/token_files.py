"""Token-id files: one concatenated id array per file, document boundaries in Elias-Fano code.

Layout of a file, all numbers little-endian: the ids of its documents one after another, the
document ids as signed 64-bit integers, the low bits and the high bits of the boundaries, and
a footer of fixed size. Ids take two bytes if the tokenizer has at most 65,536 of them, else
four. Boundaries take about two bits and log2(tokens per document) bits a document.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimbench.llm.shards import new_shard, open_shard
from claimbench.llm.tokens import default_tokenizer, text_encoder
from claimbench.session import output_dir

FOOTER = "<8s7Q"
MAGIC = b"TOKIDS01"
#: Bytes of ids read at once and handed on in one batch.
READ_BYTES = 8 << 20
MANIFEST = "shard int, path string, n_docs long, n_tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


class EliasFano:
    """A non-decreasing sequence of integers with access by position.

    The low ``low_bits`` bits of each value are stored as they are; the rest as one set bit
    per value in a bit string. ``select`` finds its k-th set bit by a binary search over running
    counts, of which there is one of 32 bits for every 512 bits of the string.
    """

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.low_bits, self.low = n, low_bits, low
        self.high = np.pad(high, (0, -len(high) % 8)).reshape(-1, 8)
        self.before = np.zeros(len(self.high) + 1, np.uint32)
        np.cumsum(np.bitwise_count(self.high).sum(axis=1, dtype=np.uint32), out=self.before[1:])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // n).bit_length() - 1) if n else 0
        low = np.packbits((values[:, None] >> np.arange(low_bits) & 1).astype(np.uint8), bitorder="little")
        bits = np.zeros((n + (top >> low_bits)) // 64 * 64 + 64, np.uint8)
        bits[(values >> low_bits) + np.arange(n)] = 1
        return cls(n, low_bits, low, np.packbits(bits, bitorder="little").view("<u8"))

    def select(self, k) -> np.ndarray:
        """Values at the positions ``k``, an integer or an array of them."""
        k = np.atleast_1d(np.asarray(k, np.int64))
        block = np.searchsorted(self.before, k.astype(np.uint32), side="right") - 1
        bits = np.unpackbits(self.high[block].view(np.uint8), axis=1, bitorder="little")
        place = np.argmax(np.cumsum(bits, axis=1, dtype=np.int16) > (k - self.before[block])[:, None], axis=1)
        at = k[:, None] * self.low_bits + np.arange(self.low_bits)
        low = ((self.low[at >> 3] >> (at & 7) & 1).astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)
        return (block * 512 + place - k) << self.low_bits | low


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write the ids of every whole text, in ascending order of ``doc_id``, and return the manifest.

    Each document ends with ``end_id``; a null text counts as empty. Documents without an id
    come first. Rows that repeat an id all stay, in the order of a hash of their texts. Other
    columns are ignored. An empty table gives an empty manifest.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        ids, ends, nulls, shard = [], [], 0, None
        for batch in batches:
            if batch.num_rows and shard is None:
                shard = new_shard(folder, ".tokens")
            lengths = np.empty(batch.num_rows, np.int64)
            for i, value in enumerate(batch.column("text")):
                coded = encoder.encode(value.as_py()) + end
                lengths[i] = len(coded) // 4
                shard[2].write(coded if width == 4 else np.frombuffer(coded, "<u4").astype("<u2").tobytes())
            nulls += batch.column("doc_id").null_count
            ids.append(batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False))
            ends.append(lengths)
        if shard is None:
            return
        number, path, out = shard
        ids, ends = np.concatenate(ids).astype("<i8"), np.cumsum(np.concatenate(ends))
        bounds = EliasFano.encode(ends)
        for part in (ids, bounds.low, bounds.high):
            out.write(part.tobytes())
        out.write(struct.pack(FOOTER, MAGIC, len(ids), nulls, ends[-1], width, bounds.low_bits, bounds.low.nbytes, bounds.high.nbytes))
        out.close()
        yield pa.RecordBatch.from_pydict({"shard": pa.array([number], pa.int32()), "path": [path], "n_docs": [len(ids)], "n_tokens": [int(ends[-1])]})

    # Ranges are numbered in ascending order, so the task number orders the files.
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files in ``manifest``: doc_id, start (ids of all documents before it),
    n_tokens and ids (little-endian unsigned 32-bit integers)."""
    # One row per file, so that the running sum is over a short table.
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.select("shard", "path", F.coalesce(before, F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from read_file(row["path"], row["before"])

    return files.repartitionByRange(max(1, manifest.count()), "shard").mapInArrow(read, DOCUMENTS)


def read_file(path: str, before: int = 0) -> Iterator[pa.RecordBatch]:
    """Documents of one file in batches; ``before`` counts the ids of the files before it."""
    with open_shard(path) as f:
        size, footer = f.size(), struct.calcsize(FOOTER)
        magic, n, nulls, n_tokens, width, low_bits, low_size, high_size = struct.unpack(FOOTER, f.read_at(footer, size - footer))
        if magic != MAGIC or n_tokens * width + 8 * n + low_size + high_size + footer != size:
            raise ValueError(f"not a whole token-id file: {path}")
        at = n_tokens * width
        doc_ids = np.frombuffer(f.read_at(8 * n, at), "<i8")
        low = np.frombuffer(f.read_at(low_size, at + 8 * n), np.uint8)
        high = np.frombuffer(f.read_at(high_size, at + 8 * n + low_size), "<u8")
        bounds, first, begin = EliasFano(n, low_bits, low, high), 0, 0
        while first < n:
            ends = bounds.select(np.arange(first, min(n, first + 4096)))
            ends = ends[: max(1, np.searchsorted(ends, begin + READ_BYTES // width, side="right"))]
            last = int(ends[-1])
            ids = np.frombuffer(f.read_at((last - begin) * width, begin * width), f"<u{width}").astype("<u4")
            starts = np.concatenate([[begin], ends[:-1]])
            chunk = [ids[a - begin : b - begin].tobytes() for a, b in zip(starts, ends)]
            known = np.arange(first, first + len(ends)) < nulls
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids[first : first + len(ends)], pa.int64(), mask=known), pa.array(starts + before), pa.array(ends - starts), pa.array(chunk, pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"],
            )
            first, begin = first + len(ends), last


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents into token-id files, read them back and digest each document's ids."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    manifest = write_token_files(docs, output_dir(spark, "token-files"), default_tokenizer())
    return read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
