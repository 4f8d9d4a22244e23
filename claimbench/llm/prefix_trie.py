"""The trie of conversations: every beginning that conversations share, and what sharing it saves.

Conversations that begin alike are neighbours once sorted, and two neighbours share as many turns as
the deepest node above both. Sorted conversations are cut into parts of bounded size. In each, the
links between neighbours are taken from the deepest up, and a union-find joins what they tie
together: every join makes a branching node, and the turns on the way up to it become nodes with
one child. Nodes that reach over the edge of a part are added up over all parts.

A node is known by a digest of all turns up to it, so texts are read only once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of a digest, and bytes of digests per part aimed at.
DIGEST, PART_BYTES = 16, 4 << 20
NO_ENDS = hashlib.sha256(b"").hexdigest()

ENDED = "path binary, words array<long>, n long, conv_id long, ends string"
NODES = (
    "open boolean, node binary, parent binary, parent_conv_id long, conv_id long, depth long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
)


def paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path, words) of each conversation: digests of its first turn, its first two turns and
    so on, one after another, and the number of words of each turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)), 1, DIGEST)
    # Only digests and counts leave the task that reads a text.
    turn = F.struct("turn", said.alias("said"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    gathered = turns.where("conv_id IS NOT NULL").select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for said in batch.column("said").to_pylist():
                last, path = b"", []
                for turn in said:
                    last = hashlib.blake2b(last + turn, digest_size=DIGEST).digest()
                    path.append(last)
                found.append(b"".join(path))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(found, pa.binary()), batch.column("words")], ["conv_id", "path", "words"])

    return gathered.select("conv_id", "turns.said", "turns.words").mapInArrow(read, "conv_id long, path binary, words array<long>")


def distinct_paths(found: DataFrame) -> DataFrame:
    """Each path once, with the number, the smallest and a digest of the ids of the conversations that have it.

    The digest needs all ids in a row. They are sorted and joined in blocks first; what then
    streams through one task is text, of which it holds one batch at a time.
    """
    end = F.substring("path", -DIGEST, DIGEST)
    # A thousand successive ids make a block.
    blocks = found.groupBy(end.alias("end"), F.shiftright("conv_id", 10).alias("block")).agg(
        F.first("path").alias("path"), F.first("words").alias("words"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"),
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"),
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", pa.binary()), ("words", pa.list_(pa.int64())), ("n", pa.int64()), ("conv_id", pa.int64()), ("ends", pa.string())])
        current, digest = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current and row["path"] == current["path"]:
                    digest.update(b",")
                    current["n"] += row["n"]
                else:
                    if current:
                        done.append(current | {"ends": digest.hexdigest()})
                    current, digest = {c: row[c] for c in ("path", "words", "n", "conv_id")}, hashlib.sha256()
                digest.update(row["ids"].encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if current:
            yield pa.RecordBatch.from_pylist([current | {"ends": digest.hexdigest()}], schema)

    return blocks.repartition("end").sortWithinPartitions("end", "block").drop("end", "block").mapInArrow(read, ENDED)


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two conversations share from the first on. Equal digests mean equal beginnings, so this is a binary search."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        at = slice((middle - 1) * DIGEST, middle * DIGEST)
        low, high = (middle, high) if a[at] == b[at] else (low, middle - 1)
    return low


class Forest:
    """The nodes of one part: a union-find over its sorted paths, each set being a subtree with its top node still open to joins."""

    def __init__(self, rows: list[dict], before: bytes | None, after: bytes | None):
        self.rows, last = rows, len(rows) - 1
        self.shared = [shared_turns(a["path"], b["path"]) for a, b in zip(rows, rows[1:])]
        # Turns shared with the neighbouring parts; not even the root is shared with one that doesn't exist.
        self.left = -1 if before is None else shared_turns(before, rows[0]["path"])
        self.right = -1 if after is None else shared_turns(rows[last]["path"], after)
        self.up = list(range(len(rows)))
        self.tops = []
        for i, (row, next_shared) in enumerate(zip(rows, [*self.shared, self.right])):
            depth = len(row["path"]) // DIGEST
            # A path that its successor goes on from is no leaf.
            leaf = int(next_shared < depth)
            self.tops.append({"first": i, "last": i, "depth": depth, "n": row["n"], "conv_id": row["conv_id"], "children": 0, "leaves": leaf, "saved": 0, "ends": row["ends"], "below": []})
        self.nodes = []

    def find(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def climb(self, i: int, depth: int) -> None:
        """Close the top nodes of set ``i`` until its top is at ``depth``."""
        top = self.tops[i]
        row = self.rows[top["first"]]
        while top["depth"] > depth:
            at = top["depth"]
            # What the part before has too was counted as a node and as a child there.
            new = not (top["first"] == 0 and at <= self.left)
            opened = not new or (top["last"] == len(self.rows) - 1 and at <= self.right)
            if at:
                top["saved"] += (top["n"] - new) * row["words"][at - 1]
            node = {
                "open": opened, "node": row["path"][max(at - 1, 0) * DIGEST : at * DIGEST], "parent": row["path"][max(at - 2, 0) * DIGEST : (at - 1) * DIGEST] if at else None,
                "parent_conv_id": None, "conv_id": top["conv_id"], "depth": at, "n_convs": top["n"], "n_children": top["children"], "n_leaves": top["leaves"],
                "saved_tokens": top["saved"], "ends": top["ends"],
            }
            if not opened:
                for below in top["below"]:
                    below["parent_conv_id"] = node["conv_id"]
            self.nodes.append(node)
            top |= {"depth": at - 1, "children": int(new), "ends": None, "below": [node]}

    def join(self, a: int, b: int, depth: int) -> None:
        self.climb(a, depth)
        self.climb(b, depth)
        x, y = self.tops[a], self.tops[b]
        if len(x["below"]) < len(y["below"]):
            a, b, x, y = b, a, y, x
        self.up[b] = a
        x["below"] += y["below"]
        x |= {c: x[c] + y[c] for c in ("n", "children", "leaves", "saved")}
        x |= {"first": min(x["first"], y["first"]), "last": max(x["last"], y["last"]), "conv_id": min(x["conv_id"], y["conv_id"]), "ends": x["ends"] or y["ends"]}

    def grow(self) -> list[dict]:
        """All nodes of the part, those that reach over its edges marked open and with their share only."""
        for i in sorted(range(len(self.shared)), key=lambda i: -self.shared[i]):
            self.join(self.find(i), self.find(i + 1), self.shared[i])
        self.climb(self.find(0), -1)
        return self.nodes


def part_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one part, given as its paths and, with no number of conversations, its neighbours' nearest paths."""
    rows = sorted(table.select(["path", "words", "n", "conv_id", "ends"]).to_pylist(), key=lambda r: r["path"])
    own = [r for r in rows if r["n"] is not None]
    before = rows[0]["path"] if rows[0]["n"] is None else None
    after = rows[-1]["path"] if rows[-1]["n"] is None else None
    types = {"open": pa.bool_(), "node": pa.binary(), "parent": pa.binary(), "ends": pa.string()}
    nodes = Forest(own, before, after).grow()
    return pa.table({c: pa.array([n[c] for n in nodes], types.get(c, pa.int64())) for c in nodes[0]})


def prefix_trie(turns: DataFrame, folder: str, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning (role and text of the first turns) of the conversations in ``turns``.

    ``turns`` has conv_id, turn, role and text; a conversation's turns are ordered by turn, null first, and
    those of the same number in a fixed order. Null roles and texts are empty; turns without a conv_id
    are left out. ``conversations`` (conv_id) may name some that have no turns: they belong to the
    root, the beginning without turns. Other columns are ignored. The digests of one conversation's
    turns, 16 bytes each, must fit into a row. Working tables are written below ``folder``.

    conv_id, depth: the smallest conversation that begins so, and the number of turns. parent_conv_id: the
    same id for one turn less (null for the root). n_convs, n_children, n_leaves: conversations that begin so,
    ways in which they go on, and ends of branches from here. saved_tokens: words that need not be
    read again if every shared beginning from here on is read once. ends_sha256: SHA-256 of the ids,
    ascending and joined by commas, of the conversations that end here.
    """
    spark = turns.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    found = paths(turns)
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct().join(turns, "conv_id", "left_anti")
        found = found.union(silent.select("conv_id", F.lit(b""), F.array().cast("array<long>")))
    ended = stored(distinct_paths(found), "paths")

    size = ended.agg(F.sum(F.length("path") + DIGEST)).first()[0] or 0
    parts = stored(ended.repartitionByRange(1 + size // PART_BYTES, "path").withColumn("part", F.spark_partition_id()), "parts")
    order = Window.orderBy("part")
    # One row per part.
    edges = parts.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    near = edges.select("part", F.array(F.lag("last").over(order), F.lead("first").over(order)).alias("near"))
    near = near.select("part", F.explode("near").alias("path")).where("path IS NOT NULL")
    nodes = stored(parts.unionByName(near, allowMissingColumns=True).groupBy("part").applyInArrow(part_nodes, NODES), "nodes")

    crossing = nodes.where("open").groupBy("node").agg(
        F.first("parent").alias("parent"), F.lit(None).cast("long").alias("parent_conv_id"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends").alias("ends"),
    )
    crossing = stored(crossing, "crossing")
    above = crossing.select(F.col("node").alias("parent"), F.col("conv_id").alias("crossing_parent"))
    whole = nodes.where("NOT open").drop("open").unionByName(crossing).join(above, "parent", "left")
    return whole.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "crossing_parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
