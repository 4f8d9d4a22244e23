"""Packing of documents into sequences of a fixed number of tokens by minimum bin slack.

Texts are encoded and cut into whole windows and one remainder each. Remainders wait in a
pool; a subset-sum over their lengths picks those that fill a window best. Each task packs
what it reads, so nothing is shuffled, and only its last few windows stay partly empty.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbench.llm.tokens import default_tokenizer, text_encoder

#: Ids that wait in a task's pool before windows are filled from it.
POOL_TOKENS = 4_000_000
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def best_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Lengths and copies, out of ``counts``, whose sum comes closest to ``capacity`` from below.

    Bit s of ``reached`` says that some choice sums to s. Copies of a length are added in
    groups of 1, 2, 4 ..., and the groups are walked back from the best sum.
    """
    reached, keep, groups = 1, (2 << capacity) - 1, []
    for length in sorted((x for x in counts if x <= capacity), reverse=True):
        left, size = min(counts[length], capacity // length), 1
        while left:
            copies = min(size, left)
            groups.append((length, copies, reached))
            reached |= reached << length * copies & keep
            left, size = left - copies, size * 2
        if reached >> capacity & 1:
            break
    total, picked = reached.bit_length() - 1, Counter()
    for length, copies, before in reversed(groups):
        if not before >> total & 1:
            picked[length] += copies
            total -= length * copies
    return dict(picked)


def fill_windows(counts: dict[int, int], capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Choices of lengths, each with the number of windows it fills, until ``counts`` is used up.

    Every window starts from the longest length left. ``counts`` shrinks as choices are taken.
    """
    while counts:
        longest = max(counts)
        rest = {x: n - (x == longest) for x, n in counts.items() if n > (x == longest)}
        picked = Counter(best_fill(rest, capacity - longest)) + Counter({longest: 1})
        times = min(counts[x] // n for x, n in picked.items())
        for x, n in picked.items():
            counts[x] -= n * times
            if not counts[x]:
                del counts[x]
        yield picked, times


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most ``capacity`` tokens.

    A document is the ids of its text (null: none) and ``end_id``. Returns, per piece, doc_id,
    start in the document, length, doc_tokens, sequence_id, offset in the sequence and ids
    (little-endian unsigned 32-bit). Rows without an id, and rows that repeat one, are packed
    like others. Other columns are ignored. ``sequence_id`` holds the task number, so write
    the result before using it twice.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        pool, waiting, out = defaultdict(list), 0, []
        sequence = TaskContext.get().partitionId() << 36

        def place(pieces: list) -> None:
            nonlocal sequence
            offset = 0
            for piece in pieces:
                out.append((*piece[:4], sequence, offset, piece[4]))
                offset += piece[2]
            sequence += 1

        def empty_pool(last: bool) -> int:
            """Fill windows; those with room left go back to the pool unless it is the last time."""
            back = []
            for picked, times in fill_windows({x: len(v) for x, v in pool.items()}, capacity):
                full = last or sum(x * n for x, n in picked.items()) == capacity
                for _ in range(times):
                    pieces = [pool[x].pop() for x, n in picked.items() for _ in range(n)]
                    place(pieces) if full else back.extend(pieces)
            pool.clear()
            for piece in back:
                pool[piece[2]].append(piece)
            return sum(piece[2] for piece in back)

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * 7
            out.clear()
            kinds = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            for key, value in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(value.as_py()) + end
                n = len(ids) // 4
                whole = n - n % capacity
                for start in range(0, whole, capacity):
                    place([(key, start, capacity, n, ids[4 * start : 4 * (start + capacity)])])
                if whole < n:
                    pool[n - whole].append((key, whole, n - whole, n, ids[4 * whole :]))
                    waiting += n - whole
                if waiting >= POOL_TOKENS:
                    waiting = empty_pool(last=False)
                if len(out) >= 4096:
                    yield flush()
        empty_pool(last=True)
        yield flush()

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(pack, PIECES)


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; one row per piece with a digest of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
