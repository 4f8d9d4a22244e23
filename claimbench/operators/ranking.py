"""Exact row numbering inside a few very large groups.

A window partitioned only by a group column puts a whole group in one task: numbering
three million cases of one outcome, or drawing a sample from one label class, would run
on a single core whatever the cluster size. Instead rows are split into many buckets by a
value that never decreases along the sort order (leading bytes of a text key, or the top
bits of a hash). A small table of per-bucket counts gives each bucket its starting
offset, and ``row_number`` then runs inside each (group, bucket) in parallel. The result
is the same numbering a single ordered window would give.

The count table has at most groups x buckets rows, so the join back to it is cheap; with
adaptive execution Spark broadcasts it once it has measured it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def leading_bytes_bucket(text: str | Column, n_bytes: int = 3) -> Column:
    """The first ``n_bytes`` UTF-8 bytes of a text as an integer, zero padded.

    Non-decreasing in binary text order, which is the order Spark compares strings in.
    """
    c = F.col(text) if isinstance(text, str) else text
    hex_prefix = F.rpad(F.substring(F.hex(c), 1, 2 * n_bytes), 2 * n_bytes, "0")
    return F.conv(hex_prefix, 16, 10).cast("long")


def hash_bucket(hash_value: str | Column, bits: int = 12) -> Column:
    """The top ``bits`` bits of a signed 64-bit hash; non-decreasing in the hash."""
    c = F.col(hash_value) if isinstance(hash_value, str) else hash_value
    return F.shiftright(c, 64 - bits)


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    bucket: Column,
    by: Sequence[str] = (),
    position: str = "position",
    group_size: str | None = "group_size",
    limit: int | Column | None = None,
) -> DataFrame:
    """Add ``position`` (1..n within each ``by`` group, following ``order``) and the
    group's size.

    ``bucket`` must never decrease along ``order`` within a group. ``limit`` keeps only the
    first rows of each group: an int, or a column expression over the per-bucket count
    table (columns ``_n`` and the group size) such as the smaller of two class sizes.
    Buckets that start beyond the limit are dropped before any row is numbered.
    """
    by = list(by)
    size_col = group_size or "_group_size"
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    group_window = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    running = group_window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *by,
        "_bucket",
        "_n",
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
        F.sum("_n").over(group_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(size_col),
    )
    if limit is not None:
        limit_col = F.lit(int(limit)) if isinstance(limit, int) else limit
        offsets = offsets.withColumn("_limit", limit_col).where(F.col("_offset") < F.col("_limit"))
    offsets = offsets.drop("_n")

    left, right = b.alias("_rows"), offsets.alias("_offsets")
    cond = [F.col(f"_rows.{c}").eqNullSafe(F.col(f"_offsets.{c}")) for c in [*by, "_bucket"]]
    keep = [F.col(f"_offsets.{c}") for c in ["_offset", size_col] + (["_limit"] if limit is not None else [])]
    joined = left.join(right, cond, "inner").select("_rows.*", *keep)

    in_bucket = Window.partitionBy(*by, "_bucket").orderBy(*order)
    numbered = joined.withColumn(position, (F.col("_offset") + F.row_number().over(in_bucket)).cast("long"))
    if limit is not None:
        numbered = numbered.where(F.col(position) <= F.col("_limit")).drop("_limit")
    numbered = numbered.drop("_bucket", "_offset")
    if group_size is None:
        numbered = numbered.drop(size_col)
    return numbered


def double_bucket(value: str | Column, bits: int = 12) -> Column:
    """A bucket of a double that never decreases as the value grows, for any double:
    ``atan`` maps the whole line onto a bounded interval, which is cut into 2^bits equal
    parts; NaN, which Spark orders above every number, gets a bucket of its own on top."""
    c = F.col(value) if isinstance(value, str) else value
    scale = float(1 << bits) / 3.141592653589793
    return F.when(F.isnan(c), F.lit(1 << bits)).otherwise(F.floor((F.atan(c) + F.lit(1.5707963267948966)) * F.lit(scale))).cast("long")


def running_sums(
    df: DataFrame,
    order: str,
    bucket: Column,
    sums: Sequence[str],
    by: Sequence[str] = (),
    suffix: str = "_upto",
) -> DataFrame:
    """Add, for each row, the sums of ``sums`` over all rows of its group whose ``order``
    value is at most its own (``<name><suffix>``), and the group totals (``<name>_total``).

    ``df`` should hold one row per distinct ``order`` value per group. ``bucket`` must never
    decrease as ``order`` grows. Per-bucket totals form a small table whose running offsets
    are added to running sums computed inside each (group, bucket) in parallel, so a group
    with millions of distinct values is not gathered into one task.
    """
    by = list(by)
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy(*by, "_bucket").agg(*[F.sum(c).alias(f"_b_{c}") for c in sums])
    group_window = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    before = group_window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = group_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        *by,
        "_bucket",
        *[F.coalesce(F.sum(f"_b_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums],
        *[F.sum(f"_b_{c}").over(whole).alias(f"{c}_total") for c in sums],
    )
    left, right = b.alias("_rows"), offsets.alias("_offsets")
    cond = [F.col(f"_rows.{c}").eqNullSafe(F.col(f"_offsets.{c}")) for c in [*by, "_bucket"]]
    joined = left.join(right, cond, "inner").select(
        "_rows.*", *[F.col(f"_offsets._off_{c}") for c in sums], *[F.col(f"_offsets.{c}_total") for c in sums]
    )
    inside = Window.partitionBy(*by, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined
    for c in sums:
        out = out.withColumn(f"{c}{suffix}", F.col(f"_off_{c}") + F.sum(c).over(inside))
    return out.drop("_bucket", *[f"_off_{c}" for c in sums])


def gather_sorted(df: DataFrame, by: Sequence[str], value: str, out: str, n_bytes: int = 2) -> DataFrame:
    """Per group, all ``value``s (nulls dropped, duplicates kept) as one array in binary
    text order. Values are first sorted in parallel within (group, key-prefix) parts; the
    group's parts are then only concatenated in prefix order."""
    by = list(by)
    parts = df.where(F.col(value).isNotNull()).groupBy(*by, leading_bytes_bucket(value, n_bytes).alias("_part")).agg(
        F.array_sort(F.collect_list(value)).alias("_values")
    )
    ordered = F.array_sort(F.collect_list(F.struct("_part", "_values")))
    return parts.groupBy(*by).agg(F.flatten(F.transform(ordered, lambda p: p["_values"])).alias(out))
