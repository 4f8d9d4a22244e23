"""Near copies: texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

The join is exact. With all shingles in one order, two such sets share one of their first, so only
texts that share one meet. Shingles that many texts hold come last in that order: a passage
that a third of all texts quote brings them together only if they hold little else.
Texts meet in tiles: texts with a shingle in common and of about the same size. Each
brings a bitmap of its hashed shingles; the bits that one has and the other lacks bound
their overlap from above and rule out nearly all pairs. What the bitmaps allow ties texts
into groups, which hold all links; within them, shingles are intersected.

Both steps skip pairs that are tied together already. A group of many copies thus costs a few
links a text, not one for each pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimbench.llm.components import connected_components
from claimbench.llm.words import in_chunks, mix, word_hashes
from claimbench.session import output_dir

WORDS, PERCENT = 5, 80
#: Most texts on one side of a tile, and most shingles on one side of a group.
TILE_ROWS, GROUP_SHINGLES = 4096, 2_000_000
#: Common shingles counted by each task, and put last in the order of all.
COUNTED, COMMON = 1 << 16, 100_000


def shingle_sets(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct hashed shingles of each text one after another, and where each text's begin.

    A text with fewer words than a shingle has one shingle, of all its words; one without words has none.
    """
    words, _, bounds = word_hashes(texts)
    n = np.diff(bounds)
    text = np.repeat(np.arange(len(n)), n)
    hashed = np.zeros(len(words), np.uint64)
    for i in range(WORDS):
        # Words past the end of a text count as none.
        there = np.arange(len(words)) + i < bounds[1:][text]
        word = np.zeros(len(words), np.uint64)
        word[: len(words) - i] = words[i:]
        hashed = mix(hashed + np.where(there, word, np.uint64(0)) + np.uint64(i))
    starts = np.arange(len(words)) - bounds[:-1][text]
    whole = starts < np.maximum(n - WORDS + 1, 1)[text]
    hashed, text = hashed[whole], text[whole]
    order = np.lexsort((hashed, text))
    hashed, text = hashed[order], text[order]
    new = np.ones(len(hashed), bool)
    new[1:] = (hashed[1:] != hashed[:-1]) | (text[1:] != text[:-1])
    return hashed[new], np.searchsorted(text[new], np.arange(len(n) + 1))


def set_id(shingles: np.ndarray) -> int:
    """64 bits that stand for a set."""
    total = np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), keepdims=True) + np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


def prefix_size(n: int) -> int:
    """How many of the first shingles of a set of ``n``, in any order of all shingles, hold one that every similar set shares."""
    return n - -(-PERCENT * n // 100) + 1


def bitmap(shingles: np.ndarray, width: int = 0) -> bytes:
    """A bit for each shingle's low bits, in ``width`` bits or, by default, the next power of two from twice
    the set's size, at least 64."""
    width = width or 1 << max(6, (len(shingles) - 1).bit_length() + 1)
    bits = np.zeros(width, np.uint8)
    bits[(shingles & np.uint64(width - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def most_frequent(keys: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts of distinct keys, brought down to ``size`` keys by taking the largest count left out from all.

    However often counts are merged this way, each is too low by at most the sum of all over ``size``.
    """
    keys, place = np.unique(keys, return_inverse=True)
    counts = np.bincount(place, counts, len(keys)).astype(np.int64)
    if len(keys) > size:
        counts -= np.partition(counts, -size - 1)[-size - 1]
        keys, counts = keys[counts > 0], counts[counts > 0]
    return keys, counts


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Up to ``COMMON`` shingles that most texts hold, the most frequent last.

    All texts are counted, equal ones that one task reads once. The counts decide only the order of
    shingles, so their error changes no link.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, keys, counts = set(), np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            for _, texts in in_chunks(batch.column("text")):
                shingles, bounds = shingle_sets(texts)
                new = np.zeros(len(texts), bool)
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    node = set_id(shingles[a:b])
                    new[i] = node not in seen
                    seen.add(node)
                shingles = shingles[np.repeat(new, np.diff(bounds))]
                keys, counts = most_frequent(np.concatenate([keys, shingles]), np.concatenate([counts, np.ones(len(shingles), np.int64)]), COUNTED)
        often = counts > 1
        yield pa.RecordBatch.from_arrays([pa.array(keys[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

    counted = docs.select("text").mapInArrow(read, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counted.orderBy(F.desc("n"), "shingle").limit(COMMON).collect()
    return np.array([r["shingle"] for r in reversed(rows)], np.int64).view(np.uint64)


def features(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """doc_id, n_shingles, node (what stands for the set), prefix and bits of every text.

    The prefix holds the first shingles of the set: those not in ``common`` by size, then the others in its order.

    Of equal sets that one task reads, only the first has prefix and bits, so that a text copied
    very often weighs little in what follows.
    """

    by_size = np.argsort(common)
    ordered = common[by_size]

    def first_of(shingles: np.ndarray) -> np.ndarray:
        if len(ordered):
            at = np.minimum(np.searchsorted(ordered, shingles), len(ordered) - 1)
            place = np.where(ordered[at] == shingles, by_size[at] + 1, 0)
            shingles = shingles[np.argsort(place, kind="stable")]
        return shingles[: prefix_size(len(shingles))]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for first, texts in in_chunks(batch.column("text")):
                shingles, bounds = shingle_sets(texts)
                nodes, prefixes, bits = [], [], []
                known = batch.column("doc_id")[first : first + len(texts)].is_valid().to_pylist()
                for a, b, valid in zip(bounds[:-1], bounds[1:], known):
                    node = set_id(shingles[a:b]) if b > a else None
                    new = valid and node is not None and node not in seen
                    if new:
                        seen.add(node)
                    nodes.append(node)
                    # 40 bits are enough to find texts that may share a shingle.
                    prefixes.append((first_of(shingles[a:b]) >> np.uint64(24)).astype(np.int64) if new else None)
                    bits.append(bitmap(shingles[a:b]) if new else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first : first + len(texts)], pa.array(np.diff(bounds)), pa.array(nodes, pa.int64()), pa.array(prefixes, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                    ["doc_id", "n_shingles", "node", "prefix", "bits"],
                )

    return docs.mapInArrow(read, "doc_id long, n_shingles long, node long, prefix array<long>, bits binary")


def tiles(found: DataFrame) -> DataFrame:
    """Texts that may be similar, side by side: token, band, low, high, block, node, n, bits.

    Rows with the same first four columns are a tile. Its rows are of one block or of two; in
    the latter case only pairs across them count.
    """
    postings = found.select(F.explode("prefix").alias("token"), "node", F.col("n_shingles").alias("n"))
    same = Window.partitionBy("token")
    shared = postings.withColumn("first", F.min("node").over(same)).withColumn("last", F.max("node").over(same)).where("first != last").select("token", "node", "n").distinct()

    # Near copies share many shingles; of those that the same texts share, one will do.
    members = shared.groupBy("token").agg(F.count("*").alias("c"), F.expr("bit_xor(xxhash64(node))").alias("x"), F.min("node").alias("m"))
    enough = members.groupBy("c", "x", "m").agg(F.min("token").alias("token")).select("token")

    # A band holds the sizes with equally wide bitmaps, and larger texts that can be similar to one of these.
    band = F.greatest(F.lit(6), F.length(F.bin(F.col("n") - 1)) + 1)
    lower = F.when((band > 6) & (F.col("n") * PERCENT <= F.pow(F.lit(2), band - 2) * 100), F.array(band, band - 1)).otherwise(F.array(band))
    banded = shared.join(enough, "token", "left_semi").withColumn("band", F.explode(lower))
    counts = banded.groupBy("token", "band").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("blocks"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    placed = banded.join(counts, ["token", "band"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    bits = found.groupBy("node").agg(F.first("bits").alias("bits"))
    return placed.join(bits, "node").select("token", "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "n", "bits")


def may_link(sizes: np.ndarray, bits: np.ndarray, i: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``others`` the sizes and bitmaps allow to be similar to ``i``, and in how many bits they differ."""
    # Least overlap with which a pair is similar: 80 / 180 of both sizes, rounded up.
    needed = -(-PERCENT * (sizes[i] + sizes[others]) // (100 + PERCENT))
    fit = (needed <= sizes[i]) & (needed <= sizes[others])
    others, needed = others[fit], needed[fit]
    theirs = bits[others]
    lacking = np.bitwise_count(bits[i] & ~theirs).sum(axis=1, dtype=np.int64)
    lacked = np.bitwise_count(theirs & ~bits[i]).sum(axis=1, dtype=np.int64)
    fit = (lacking <= sizes[i] - needed) & (lacked <= sizes[others] - needed)
    return others[fit], (lacking + lacked)[fit]


def ties(sizes: np.ndarray, bits: np.ndarray, blocks: np.ndarray, similar: Callable[[int, int], bool] | None = None) -> Iterator[tuple[int, int]]:
    """Pairs that tie together all texts which bitmaps, and ``similar`` if given, allow to be similar.

    With rows of two blocks, only pairs across them count.
    """
    across = blocks.min() != blocks.max()
    group = np.arange(len(sizes))
    for i in range(1, len(sizes)):
        others = np.arange(i)
        if across:
            others = others[blocks[:i] != blocks[i]]
        others, differing = may_link(sizes, bits, i, others)
        if similar:
            others = others[np.argsort(differing, kind="stable")]
        while len(others):
            if group[others[0]] != group[i] and (similar is None or similar(i, others[0])):
                yield i, others[0]
                group[group == group[others[0]]] = group[i]
                others = others[group[others] != group[i]]
            else:
                others = others[1:]


def same_width(bits: list[bytes], band: int) -> np.ndarray:
    """Bitmaps as rows of words, twice as wide ones folded to the width of the band."""
    size = (1 << band) // 8
    return np.array([np.frombuffer(b, "<u8") if len(b) == size else np.frombuffer(b[:size], "<u8") | np.frombuffer(b[size:], "<u8") for b in bits])


def runs(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.Table]:
    """The rows of each key, in input sorted by its first ``n_keys`` columns."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        keys = np.stack([rows[i].to_numpy() for i in range(n_keys)], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for a, b in zip([0, *cuts], cuts):
            yield rows[a:b]
        rest = rows[cuts[-1] if len(cuts) else 0 :]
    if rest is not None:
        yield rest


def pairs_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def possible_links(tiled: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of nodes that tie together all that the bitmaps of a tile allow to be similar."""
    key = ["token", "band", "low", "high"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = set()
        for rows in runs(batches, len(key)):
            if len(rows) > 1:
                nodes, sizes, blocks = (rows[c].to_numpy() for c in ("node", "n", "block"))
                bits = same_width(rows["bits"].to_pylist(), rows["band"][0].as_py())
                found.update((int(nodes[i]), int(nodes[j])) for i, j in ties(sizes, bits, blocks))
            if len(found) > 500_000:
                yield pairs_batch(list(found))
                found.clear()
        yield pairs_batch(list(found))

    return tiled.repartition(*key).sortWithinPartitions(*key, "node").mapInArrow(read, "a long, b long").distinct()


def links_within(groups: DataFrame) -> DataFrame:
    """Pairs (a, b) of similar nodes that tie together all similar texts of each group.

    ``groups`` has root, low, high (what is compared at once), block, node and text.
    """
    key = ["root", "low", "high"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for rows in runs(batches, len(key)):
            nodes, blocks, sets = rows["node"].to_numpy(), rows["block"].to_numpy(), []
            for part in rows["text"].chunks:
                for _, texts in in_chunks(part):
                    shingles, bounds = shingle_sets(texts)
                    sets += [shingles[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            sizes = np.array([len(x) for x in sets])
            width = 1 << max(6, (8 * int(sizes.max())).bit_length())
            bits = np.array([np.frombuffer(bitmap(x, width), "<u8") for x in sets])

            def similar(i: int, j: int) -> bool:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                return common > 0 and 100 * common >= PERCENT * (sizes[i] + sizes[j] - common)

            found += [(int(nodes[i]), int(nodes[j])) for i, j in ties(sizes, bits, blocks, similar)]
            if len(found) > 100_000:
                yield pairs_batch(found)
                found = []
        yield pairs_batch(found)

    return groups.select(*key, "block", "node", "text").repartition(*key).sortWithinPartitions(*key).mapInArrow(read, "a long, b long")


def mark_near_copies(docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles and component_id, the smallest id that links lead to.

    Links are between texts with a similarity of 0.8 or more. Texts without words, null ones
    included, are linked with nothing. Rows without an id get no component. Rows that repeat
    an id are one document: they share all their links. Other columns are ignored. Working tables
    are written below ``folder``.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    found = stored(features(docs, common_shingles(docs)), "features")
    known = found.where("bits IS NOT NULL")
    roots = connected_components(stored(possible_links(tiles(known)), "possible"), f"{folder}/groups")
    # Roots belong to their groups too.
    members = roots.union(roots.select("root", "root")).distinct().join(known.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n")), "node")
    sizes = members.groupBy("root").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).cast("int").alias("blocks"))
    members = members.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    groups = docs.join(members, "doc_id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = links_within(groups.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))

    # Rows that repeat an id with another text.
    repeated = found.where("node IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a != b").select("a", "b")
    roots = connected_components(links.union(repeated), f"{folder}/components")

    rooted = found.select("doc_id", "n_shingles", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("members")).where("members > 1")
    return rooted.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return mark_near_copies(spark.read.parquet(f"{source_dir}/documents.parquet"), output_dir(spark, "near-copies"))
