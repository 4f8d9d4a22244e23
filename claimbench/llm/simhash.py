"""SimHash near copies: texts whose 64-bit fingerprints differ in few bits, without comparing all pairs.

A fingerprint is cut into so few segments that two linked ones differ in at most one bit of some
segment. Each is indexed under every segment with one bit left out; what two fingerprints share
there, an equality join finds, and the whole fingerprints are then compared.

Equal fingerprints are one row from the start, and within a large group of similar ones only
links that tie them together are kept, never all pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbench.llm.components import connected_components
from claimbench.session import output_dir

#: Words per shingle, seed of the shingles' hashes, and bits in which linked fingerprints may differ.
WORDS, SEED, DISTANCE = 4, 42, 4
#: First bit and end of each segment. With ``DISTANCE // 2 + 1`` of them, one has at most one differing bit.
SEGMENTS = [(64 * i // (DISTANCE // 2 + 1), 64 * (i + 1) // (DISTANCE // 2 + 1)) for i in range(DISTANCE // 2 + 1)]
#: Bits of the longest segment; a key has six more, for the bit left out.
KEY_BITS = max(b - a for a, b in SEGMENTS)
#: Bytes of text handled at once, most fingerprints of one key on each side of a tile, and the size up to which groups are compared together.
WINDOW, TILE_ROWS, SMALL = 1 << 20, 2048, 16

SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, A to Z in lower case, in lists that stand for about ``WINDOW`` bytes each."""
    begin = 0
    while begin < len(text):
        cut = SPACE.search(text, begin + WINDOW)
        end = cut.start() if cut else len(text)
        yield text[begin:end].lower().split()
        begin = end


def fingerprint(text: bytes) -> int:
    """The fingerprint as a signed 64-bit integer: a bit is set if it is in over half of the shingles' hashes.

    A text with fewer words than a shingle has one shingle, of all its words; without words it has fingerprint 0.
    """
    ones, total, words = np.zeros(64, np.int64), 0, []
    for block in word_blocks(text):
        words += block
        if len(words) >= WORDS:
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            begins = np.concatenate([[0], ends[:-1] + 1])
            spans = zip(begins.tolist(), ends[WORDS - 1 :].tolist())
            hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            total += len(hashes)
            words = words[1 - WORDS :]
    if not total and words:
        ones, total = np.unpackbits(np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], "<u8").view(np.uint8), bitorder="little").astype(np.int64), 1
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every row of ``docs`` (doc_id, text as binary)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or b"") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.mapInArrow(read, "doc_id long, fingerprint long")


def segment_value(first: int, end: int, without: int | None = None):
    """The bits of a segment, one of them cleared if ``without`` names it, as a column."""
    mask = (1 << end) - (1 << first)
    if without is not None:
        mask &= ~(1 << without)
    signed = mask - (1 << 64) if mask >> 63 else mask
    return F.shiftrightunsigned(F.col("fingerprint").bitwiseAND(F.lit(signed)), first)


def keyed(table: DataFrame, *others: str) -> DataFrame:
    """(key, fingerprint) for every segment and every bit left out of it, 64 rows for each fingerprint."""
    keys = [segment_value(a, b, bit) + (bit << KEY_BITS) for a, b in SEGMENTS for bit in range(a, b)]
    return table.select(F.explode(F.array(*keys)).alias("key"), "fingerprint", *others)


def tiled(distinct: DataFrame, folder: str) -> DataFrame:
    """Fingerprints side by side that share a segment but for one bit: key, tile, fingerprint.

    A key with many fingerprints is split into blocks, and each tile holds two of them. The few such
    keys are known from counts of whole segments, which are much fewer rows than the keys.
    """
    values = F.array(*[F.struct(F.lit(a).alias("first"), segment_value(a, b).alias("value")) for a, b in SEGMENTS])
    counts = distinct.select(F.explode(values).alias("segment"), "fingerprint").groupBy("segment").agg(F.count("*").alias("n"), F.min("fingerprint").alias("fingerprint"))
    large = counts.where(F.col("n") > TILE_ROWS // 2)
    # A fingerprint with a large segment names the keys that this segment is part of; keys of its other segments are dropped.
    keys = keyed(large, "segment", "n").where(" OR ".join(f"segment.first = {a} AND key >> {KEY_BITS} BETWEEN {a} AND {b - 1}" for a, b in SEGMENTS))
    # The same segment with the left-out bit turned may hold up to half a tile more.
    blocks = keys.groupBy("key").agg(F.ceil((F.sum("n") + TILE_ROWS // 2) / TILE_ROWS).cast("int").alias("blocks"))
    blocks.write.parquet(f"{folder}/large-keys")
    blocks = distinct.sparkSession.read.schema(blocks.schema).parquet(f"{folder}/large-keys")

    placed = keyed(distinct).join(blocks, "key", "left").withColumn("block", F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int"))
    # Two blocks to a tile, so that every pair of fingerprints is together in one.
    other = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: i != F.col("block"))
    tiles = F.transform(other, lambda i: F.least("block", i) * F.col("blocks") + F.greatest("block", i))
    return placed.select("key", F.explode(F.when(F.col("blocks") > 1, tiles).otherwise(F.array(F.lit(0)))).alias("tile"), "fingerprint")


def ties(prints: np.ndarray) -> list[tuple[int, int]]:
    """Linked pairs that tie together all linked fingerprints of one tile."""
    group, found = np.arange(len(prints)), []
    for i in range(1, len(prints)):
        near = np.flatnonzero(np.bitwise_count(prints[:i] ^ prints[i]) <= DISTANCE)
        groups, at = np.unique(group[near], return_index=True)
        found += [(prints[i], prints[j]) for j in near[at]]
        if len(groups):
            group[: i + 1][np.isin(group[: i + 1], groups)] = groups[0]
            group[i] = groups[0]
    return found


def linked_pairs(keys: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Distinct linked pairs among rows sorted by key; those of one key tie together all that are linked there."""
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(begins, len(keys)))
    small = np.repeat(sizes <= SMALL, sizes)
    found = [np.empty((0, 2), np.uint64)]
    for step in range(1, min(SMALL, int(sizes.max(initial=1)))):
        at = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= DISTANCE]
        found.append(np.stack([prints[at], prints[at + step]], axis=1))
    for a, n in zip(begins[sizes > SMALL], sizes[sizes > SMALL]):
        found.append(np.array(ties(prints[a : a + n]), np.uint64).reshape(-1, 2))
    return np.unique(np.concatenate(found), axis=0)


def links(tiles: DataFrame) -> DataFrame:
    """Pairs (a, b) of fingerprints that tie together all linked ones."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)

        def compared(n: int) -> pa.RecordBatch:
            a, b = np.ascontiguousarray(linked_pairs(keys[:n], prints[:n]).T).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            # Keys have 28 bits, and the numbers of tiles at most 32.
            keys = np.concatenate([keys, batch.column("key").to_numpy() << 32 | batch.column("tile").to_numpy()])
            prints = np.concatenate([prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
            # The last key may go on in the next batch.
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole > 1 << 18:
                yield compared(whole)
                keys, prints = keys[whole:], prints[whole:]
        yield compared(len(keys))

    return tiles.repartition("key", "tile").sortWithinPartitions("key", "tile").mapInArrow(read, "a long, b long")


def mark_similar_fingerprints(docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest id that links lead to.

    Texts without words, null ones included, have fingerprint 0 and are linked like any other. Rows
    without an id are linked too, but lend their id to no group: a group of only such rows has a null
    component. Rows that repeat an id are texts of their own. Other columns are ignored. Working
    tables are written below ``folder``.
    """
    spark = docs.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    found = stored(fingerprints(docs), "fingerprints")
    distinct = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct")
    roots = connected_components(links(tiled(distinct.select("fingerprint"), folder)), f"{folder}/components")

    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def similar_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of similar ones."""
    return mark_similar_fingerprints(spark.read.parquet(f"{source_dir}/documents.parquet"), output_dir(spark, "simhash"))
