"""Whitening of embeddings on exact arithmetic: principal components scaled to unit variance.

All sums over the vectors are integers, so the scatter matrix is exact and doesn't depend on how
rows are spread. Its characteristic polynomial is found modulo many primes, by reduction to
Hessenberg form, and put together by Chinese remaindering. All its roots are real, which makes
the number of roots above a point the number of sign changes of the polynomial moved there; the
largest roots are halved in on until they have well over double precision. Inverse iteration
beside each root, in decimal arithmetic, gives the components.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from decimal import Decimal, localcontext
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbench.llm.neighbours import to_integers
from claimbench.session import output_dir

#: Components returned, bits to which roots are found, and decimal digits of the inverse iteration.
COMPONENTS, ROOT_BITS, DIGITS = 16, 110, 90
#: What registered embeddings are multiplied by before rounding down, and what is then added.
SCALE, OFFSET = 64, 1_000_000

WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def as_matrix(vectors: pa.ListArray, dims: int) -> np.ndarray:
    """Vectors of whole numbers as rows, of Python integers if sums of their products could pass 64 bits."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
    largest = max(int(rows.max(initial=0)), -int(rows.min(initial=0)))
    return rows if largest**2 * max(len(rows), dims) < 1 << 63 else rows.astype(object)


def exact_sums(fit: DataFrame, dims: int) -> tuple[int, list[int], list[list[int]]]:
    """(number of vectors, sums per dimension, sums of products of two dimensions) of column x."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A leading 1 makes the count and the plain sums products too.
        total = np.zeros((dims + 1, dims + 1), object)
        for batch in batches:
            rows = as_matrix(batch.column("x"), dims)
            rows = np.concatenate([np.ones((len(rows), 1), rows.dtype), rows], axis=1)
            total = total + (rows.T @ rows).astype(object)
        i, j = np.triu_indices(dims + 1)
        sums = pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], ["i", "j", "total"])

    summed = fit.select("x").mapInArrow(read, "i int, j int, total decimal(38, 0)").groupBy("i", "j").agg(F.sum("total").alias("total"))
    gram = [[0] * (dims + 1) for _ in range(dims + 1)]
    for row in summed.collect():
        gram[row["i"]][row["j"]] = gram[row["j"]][row["i"]] = int(row["total"])
    return gram[0][0], gram[0][1:], [line[1:] for line in gram[1:]]


def primes() -> Iterator[int]:
    """Primes below 2^31, from the largest down."""
    divisors = np.arange(3, 46342, 2)
    return (p for p in count((1 << 31) - 1, -2) if (p % divisors).all())


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of the characteristic polynomial modulo a prime below 2^31, the constant first.

    The matrix is brought to Hessenberg form by similarity steps; there the polynomials of its
    leading blocks follow from one another.
    """
    h = (matrix % p).astype(np.int64)
    n = len(h)
    for k in range(n - 2):
        pivots = np.flatnonzero(h[k + 1 :, k])
        if not len(pivots):
            continue
        pivot = k + 1 + int(pivots[0])
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % p).sum(axis=1)) % p
    blocks = np.zeros((n + 1, n + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(n):
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] = (blocks[k + 1] - h[k, k] * blocks[k] % p) % p
        below = 1
        for i in range(k - 1, -1, -1):
            below = below * int(h[i + 1, i]) % p
            blocks[k + 1] = (blocks[k + 1] - int(h[i, k]) * below % p * blocks[i] % p) % p
    return blocks[n].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients for a positive semidefinite matrix of integers, the constant first; one Spark row per prime."""
    # The coefficients' absolute values add up to the product of 1 + root, at most this.
    bound = (int(np.trace(matrix)) // len(matrix) + 2) ** len(matrix)
    needed = islice(primes(), bound.bit_length() // 30 + 2)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p) for p in batch.column("p").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("p"), pa.array(found, pa.list_(pa.int64()))], ["p", "rest"])

    moduli = spark.createDataFrame([(p,) for p in needed], "p long").repartition(spark.sparkContext.defaultParallelism)
    coefficients, product = [0] * (len(matrix) + 1), 1
    for p, rest in moduli.mapInArrow(read, "p long, rest array<long>").collect():
        inverse = pow(product, -1, p)
        coefficients = [c + product * ((r - c) * inverse % p) for c, r in zip(coefficients, rest)]
        product *= p
    return [c - product if 2 * c > product else c for c in coefficients]


def roots_above(coefficients: list[int], point: int) -> int:
    """How many roots of a polynomial with only real roots lie above ``point``: its sign changes once moved there."""
    moved = list(coefficients)
    for i in range(len(moved) - 1):
        for j in range(len(moved) - 2, i - 1, -1):
            moved[j] += point * moved[j + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], k: int) -> tuple[list[int], int]:
    """The ``k`` largest positive roots (all, if fewer), times 2^shift and rounded up, and that shift."""
    degree = len(coefficients) - 1
    positive = degree - next(i for i, c in enumerate(coefficients) if c)
    trace = -coefficients[-2]
    shift = max(0, ROOT_BITS - trace.bit_length())
    scaled = [c << shift * (degree - i) for i, c in enumerate(coefficients)]
    roots, high, above_high = [], (trace << shift) + 1, 0
    for wanted in range(1, min(k, positive) + 1):
        # At least ``wanted`` roots lie above low, fewer above high; no root that is left is above the last one found.
        low, above_low = 0, positive
        while high - low > 1:
            middle = (low + high) // 2
            if above_low == wanted and above_high == wanted - 1:
                # One root is left between them, so the polynomial's sign tells its side.
                value = 0
                for c in reversed(scaled):
                    value = value * middle + c
                above = wanted if value and (value < 0) == (wanted % 2 == 1) else wanted - 1
            else:
                above = roots_above(scaled, middle)
            if above >= wanted:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        roots.append(high)
    return roots, shift


def null_vector(matrix: np.ndarray, root: Decimal, found: list[np.ndarray], seed: int) -> np.ndarray:
    """A unit vector that ``matrix`` stretches by ``root``, at right angles to those in ``found``.

    ``root`` must be very near to an eigenvalue, but not equal to one.
    """
    n, draw = len(matrix), random.Random(seed)
    vector = np.array([Decimal(draw.randint(-1000, 1000)) for _ in range(n)], object)
    for _ in range(2):
        rows = np.concatenate([matrix - root * np.identity(n, int), vector[:, None]], axis=1)
        for k in range(n):
            pivot = k + int(np.argmax(np.abs(rows[k:, k])))
            rows[[k, pivot]] = rows[[pivot, k]]
            rows[k + 1 :, k:] -= (rows[k + 1 :, k] / rows[k, k])[:, None] * rows[k, k:]
        for k in range(n - 1, -1, -1):
            vector[k] = (rows[k, n] - rows[k, k + 1 : n] @ vector[k + 1 :]) / rows[k, k]
        for other in found:
            vector = vector - (vector @ other) * other
        vector = vector / (vector @ vector).sqrt()
    return vector


def components(spark: SparkSession, scatter: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(directions as columns, each over the root of its eigenvalue; shares of the trace) of up to ``k`` components.

    Directions without any spread are no components.
    """
    if not np.trace(scatter):
        return np.empty((len(scatter), 0)), np.empty(0)
    roots, shift = largest_roots(characteristic_polynomial(spark, scatter), k)
    with localcontext() as context:
        context.prec = DIGITS
        exact = np.array([[Decimal(int(v)) for v in line] for line in scatter], object)
        found, scales, shares = [], [], []
        for number, root in enumerate(roots):
            # Whole-number polynomials with leading coefficient 1 have no root halfway between whole numbers.
            value = (Decimal(root) - Decimal("0.5")) / (1 << shift)
            found.append(null_vector(exact, value, found, number))
            scales.append(value.sqrt())
            shares.append(float(value / int(np.trace(scatter))))
        return np.array([v / s for v, s in zip(found, scales)], object).T.astype(float), np.array(shares)


def whiten(vectors: DataFrame, folder: str, k: int = COMPONENTS) -> DataFrame:
    """``vectors`` (vec_id, x: whole numbers) projected on their ``k`` main components, at unit variance.

    One row per vector and component. Mean and covariance come from every distinct vector once: n is
    their number, ``deviation`` the squared distance from the mean times n squared (null beyond 64
    bits), ``explained`` the component's share of all variance, and ``identity_error`` how far the
    covariance of the results is from the identity at most. Vectors that are null, hold a null or
    are shorter than the longest are left out. Fewer components are returned if the vectors spread in
    fewer directions, and no rows if they don't spread. Null and repeated ids are kept; other columns
    are ignored. A working table is written below ``folder``.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("x").cast("array<long>").alias("x")).where("x IS NOT NULL AND NOT exists(x, v -> v IS NULL)")
    vectors.select("x").distinct().write.parquet(f"{folder}/distinct")
    fit = spark.read.schema("x array<long>").parquet(f"{folder}/distinct")
    dims = fit.agg(F.max(F.size("x"))).first()[0]
    if not dims:
        return spark.createDataFrame([], WHITENED)
    fit, vectors = (table.where(F.size("x") == dims) for table in (fit, vectors))

    n, sums, products = exact_sums(fit, dims)
    scatter = n * np.array(products, object) - np.outer(np.array(sums, object), np.array(sums, object))
    directions, shares = components(spark, scatter, k)
    if not len(shares):
        return spark.createDataFrame([], WHITENED)

    def spread(column: pa.ListArray) -> np.ndarray:
        """n times the distance of each vector from the mean, per dimension, exact."""
        rows = as_matrix(column, dims)
        small = n * (int(np.abs(rows).max(initial=0)) + 1) + max(map(abs, sums)) < 1 << 63
        return (rows if small else rows.astype(object)) * n - np.array(sums, np.int64 if small else object)

    def covariance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(shares), len(shares)))
        for batch in batches:
            values = spread(batch.column("x")).astype(float) @ directions
            total += values.T @ values
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel() / n)], ["entry", "value"])

    entries = fit.mapInArrow(covariance, "entry long, value double").groupBy("entry").agg(F.sum("value").alias("value")).orderBy("entry").collect()
    error = float(np.abs(np.array([e["value"] for e in entries]).reshape(len(shares), -1) - np.identity(len(shares))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = spread(batch.column("x"))
            small = int(np.abs(away).max(initial=0)) ** 2 * dims < 1 << 63
            squares = ((away if small else away.astype(object)) ** 2).sum(axis=1)
            deviation = pa.array([v if v < 1 << 63 else None for v in squares.tolist()], pa.int64())
            rows, parts = len(away), len(shares)
            at = np.repeat(np.arange(rows), parts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(at)), pa.array(np.tile(np.arange(1, parts + 1, dtype=np.int32), rows)), pa.array(np.full(len(at), n)), deviation.take(pa.array(at)),
                    pa.array((away.astype(float) @ directions).ravel()), pa.array(np.tile(shares, rows)), pa.array(np.full(len(at), error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(project, WHITENED)


def rounded(vector: Column) -> Column:
    """Components as whole numbers; null if the vector or a component is null or not finite."""
    return F.transform(to_integers(vector, SCALE), lambda v: v.cast("long") + OFFSET)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding on the 16 main components of all."""
    rows = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return whiten(rows.select("vec_id", rounded(F.col("embedding")).alias("x")), output_dir(spark, "whitening"))
