"""Exact top-k search by inner product, as a Voronoi join.

Pivots divide the vectors into cells. Each query first meets the vectors of its own cell; the worst
of its best matches there is a floor for all further ones. From each cell's size and radius follow
bounds on the products with its vectors, and so the other cells that can hold a better match.
Queries of near cells are searched together, and vectors are copied only to groups of queries of
which at least one needs their cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimbench.session import output_dir, stored

#: Vectors per cell aimed at, most cells, and most vectors or queries that are compared at once, by number and by bytes.
CELL_ROWS, MOST_CELLS, BLOCK_ROWS, BLOCK_BYTES = 1024, 1024, 65_536, 32 << 20
#: Products computed at once.
PRODUCTS = 1 << 22
POINTS = "vec_id long, is_query boolean, cell int, distance double, vector binary"
MATCHES, RANKED = "query_id long, vec_id long, score long", "query_id long, rank int, vec_id long, score long"
#: Below every score.
LEAST = -(2**63)


def to_integers(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Rows of a binary column as vectors of doubles."""
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, dims)


def needed_cells(pivots: np.ndarray, data: dict[int, tuple[int, float]], queries: dict[int, float], k: int) -> list[tuple[int, int]]:
    """Pairs (cell of queries, cell of data) that can hold one of a query's ``k`` best matches.

    ``data`` has each cell's number of different ids and its radius, ``queries`` the radius of each cell's queries.
    """
    norms = np.linalg.norm(pivots, axis=1)
    cells = np.array(sorted(data))
    ids, radii = np.array([data[c][0] for c in cells]), np.array([data[c][1] for c in cells])
    pairs = []
    for own, radius in queries.items():
        middle = pivots[cells] @ pivots[own]
        spread = (norms[own] * radii + radius * norms[cells] + radius * radii) * (1 + 1e-9) + 1e-6
        lowest = middle - spread
        order = np.argsort(-lowest)
        # One id less in each cell, as it may be the query's own.
        enough = np.searchsorted(np.cumsum(ids[order] - 1), k)
        least = lowest[order[enough]] if enough < len(order) else -np.inf
        pairs += [(int(own), int(c)) for c in cells[middle + spread >= least]]
    return pairs


def in_blocks(sizes: dict[int, int], order: list[int], most: int) -> dict[int, tuple[int, int]]:
    """(first block, number of blocks) of each cell: in ``order``, small cells share a block of at most ``most`` rows, large ones are split."""
    found, block, filled = {}, 0, 0
    for cell in order:
        if filled and filled + sizes[cell] > most:
            block, filled = block + 1, 0
        found[cell] = block, -(-sizes[cell] // most)
        filled += sizes[cell]
        if filled >= most:
            block, filled = block + found[cell][1], 0
    return found


def near_order(pivots: np.ndarray, cells: list[int]) -> list[int]:
    """``cells`` in an order in which each is followed by the nearest one left."""
    left, order = sorted(cells), []
    while left:
        distance = np.linalg.norm(pivots[left] - pivots[order[-1]], axis=1) if order else [0]
        order.append(left.pop(int(np.argmin(distance))))
    return order


def best_in_block(queries: pa.Table, data: pa.Table, dims: int, k: int) -> pa.Table:
    """The ``k`` best matches of each query (query_id, query, least) among ``data`` (vec_id, vector) that score ``least`` or more; ties go to the smaller vec_id."""
    # Repeated rows would take each other's places.
    data = data.group_by(["vec_id", "vector"]).aggregate([]).sort_by("vec_id")
    ids, asked, least = data["vec_id"].to_numpy(), queries["query_id"].to_numpy(), queries["least"].to_numpy()
    found = []
    if len(ids) and len(asked):
        x = matrix(data["vector"], dims)
        step = max(1, PRODUCTS // len(ids))
        for first in range(0, len(asked), step):
            q = matrix(queries["query"][first : first + step], dims)
            exact = np.abs(q).max(initial=0) * np.abs(x).max(initial=0) * dims < 2**53
            scores = q @ x.T if exact else (q.astype(object) @ x.T.astype(object))
            for query, floor, row in zip(asked[first : first + step], least[first : first + step], scores):
                at = np.flatnonzero((row >= floor) & (ids != query))
                row = row[at]
                if len(row) > k:
                    best = np.flatnonzero(row >= np.partition(row, len(row) - k)[len(row) - k])
                    at, row = at[best], row[best]
                order = np.argsort(-row, kind="stable")[:k]
                found.append((np.full(len(order), query), ids[at[order]], row[order].astype(np.int64)))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 3
    return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))


def top_products(vectors: DataFrame, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the greatest inner product with each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id, vector (array of whole numbers as doubles) and is_query; a query's
    own vec_id is no match for it. Ties go to the smaller vec_id. Rows with a null id or vector
    take no part, nor do vectors shorter or longer than most. Rows that repeat both id and vector
    count once. Other columns are ignored. The vectors and their cells are written below ``folder``.
    """
    spark = vectors.sparkSession
    vectors = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), "vector", F.coalesce("is_query", F.lit(False)).alias("is_query"))
    common = vectors.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if common is None or not common["dims"]:
        return spark.createDataFrame([], RANKED)
    dims = common["dims"]
    vectors = vectors.where(F.size("vector") == dims)
    n_cells = min(MOST_CELLS, -(-common["count"] // CELL_ROWS))
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_cells).select("vector").collect()
    pivots = np.unique(np.array([row["vector"] for row in chosen]), axis=0)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares = (pivots**2).sum(axis=1)
        for batch in batches:
            if batch.num_rows:
                x = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
                cell = np.argmin(squares - 2 * x @ pivots.T, axis=1)
                distance = np.linalg.norm(x - pivots[cell], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("is_query"), pa.array(cell, pa.int32()), pa.array(distance), pa.array([v.tobytes() for v in x], pa.binary())],
                    ["vec_id", "is_query", "cell", "distance", "vector"],
                )

    vectors.select("vec_id", "is_query", "vector").mapInArrow(assign, POINTS).write.parquet(f"{folder}/points")
    points = spark.read.schema(POINTS).parquet(f"{folder}/points")

    # At most 1,024 rows: size and radius of each cell. Repeated rows are no further matches, so ids are counted too.
    summary = points.groupBy("cell").agg(F.count("*").alias("n"), F.count_distinct("vec_id").alias("ids"), F.max("distance").alias("radius"), F.count_if("is_query").alias("asked"), F.max(F.when(F.col("is_query"), F.col("distance"))).alias("asked_radius")).collect()
    queries = {r["cell"]: r["asked_radius"] for r in summary if r["asked"]}
    if not queries:
        return spark.createDataFrame([], RANKED)
    most = min(BLOCK_ROWS, max(1, BLOCK_BYTES // (8 * dims)))
    order = near_order(pivots, [r["cell"] for r in summary])
    blocks = in_blocks({r["cell"]: r["n"] for r in summary}, order, most)
    parts = in_blocks({r["cell"]: r["asked"] for r in summary if r["asked"]}, [c for c in order if c in queries], most)
    places = spark.createDataFrame([(c, *blocks[c], *parts.get(c, (0, 0))) for c in order], "cell int, block int, blocks int, part int, parts int")
    placed = points.join(F.broadcast(places), "cell")

    def dealt(first: str, n: str) -> Column:
        return (F.col(first) + F.pmod(F.xxhash64("vec_id"), n)).cast("int")

    def each(first: str, n: str) -> Column:
        return F.explode(F.sequence(F.col(first), F.col(first) + F.col(n) - 1))

    def search(asked: DataFrame, data: DataFrame) -> DataFrame:
        """Matches of queries (to_part, to_block, query_id, query, least) among vectors (part, block, vec_id, vector) of the same part and block."""
        sent = asked.groupBy("to_part", "to_block").cogroup(data.groupBy("part", "block"))
        return sent.applyInArrow(lambda q, x: best_in_block(q, x, dims, k), MATCHES)

    def ranked(matches: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return matches.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    # Own cells first: small cells share a block, and a large one's queries go to all of its blocks.
    asked = placed.where("is_query").withColumn("to_part", dealt("part", "parts"))
    own = asked.select("to_part", each("block", "blocks").alias("to_block"), F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.lit(LEAST).alias("least"))
    data = placed.where("parts > 0").withColumn("to_block", dealt("block", "blocks")).select(each("part", "parts").alias("part"), F.col("to_block").alias("block"), "vec_id", "vector")
    found = stored(ranked(search(own, data)), f"{folder}/own")
    floors = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))

    allowed = {own: np.zeros(len(pivots), bool) for own in queries}
    for own_cell, cell in needed_cells(pivots, {r["cell"]: (r["ids"], r["radius"]) for r in summary}, queries, k):
        allowed[own_cell][cell] = own_cell != cell
    radii = np.zeros(len(pivots))
    radii[[r["cell"] for r in summary]] = [r["radius"] for r in summary]

    def needs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                q = matrix(batch.column("query"), dims)
                norms = np.linalg.norm(q, axis=1)[:, None]
                highest = q @ pivots.T + norms * radii * (1 + 1e-9) + 1e-6
                highest += np.abs(highest) * 1e-9
                fit = (highest >= batch.column("least").to_numpy()[:, None]) & np.array([allowed[c] for c in batch.column("cell").to_pylist()])
                cells = [np.flatnonzero(row).astype(np.int32) for row in fit]
                to = [np.unique([b for c in row for b in range(blocks[c][0], sum(blocks[c]))]).astype(np.int32) for row in cells]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("to_part", "query_id", "query", "least")), pa.array(cells, pa.list_(pa.int32())), pa.array(to, pa.list_(pa.int32()))],
                    ["to_part", "query_id", "query", "least", "cells", "blocks"],
                )

    asked = asked.join(floors, "vec_id", "left").select("to_part", "cell", F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.coalesce("least", F.lit(LEAST)).alias("least"))
    asked = stored(asked.mapInArrow(needs, "to_part int, query_id long, query binary, least long, cells array<int>, blocks array<int>"), f"{folder}/asked")
    needed = asked.select(F.col("to_part").alias("part"), F.explode("cells").alias("cell")).distinct()
    data = placed.select("cell", dealt("block", "blocks").alias("block"), "vec_id", "vector").join(needed, "cell").select("part", "block", "vec_id", "vector")
    further = search(asked.select("to_part", F.explode("blocks").alias("to_block"), "query_id", "query", "least"), data)
    return ranked(found.select("query_id", "vec_id", "score").union(further))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best matches, among all embeddings, of every twentieth."""
    rows = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    vectors = rows.select("vec_id", to_integers(F.col("embedding"), 64).alias("vector"), (F.col("vec_id") % 20 == 0).alias("is_query"))
    return top_products(vectors, output_dir(spark, "nearest"))


#: The same matches, from all pairs.
NEAREST_EMBEDDINGS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
  SELECT q.vec_id AS query_id, x.vec_id, list_dot_product(q.vector, x.vector)::BIGINT AS score
  FROM v q JOIN v x ON q.vec_id <> x.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER best)::INT AS rank, vec_id, score FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY row_number() OVER best <= 20
"""
