"""Reproducible sampling of labelled claims.

A claim's draw order is a seeded 64-bit hash of its id, so the same seed and input give
the same sample whatever the partitioning, and every claim is equally likely to come
first. Positions come from ``ranking.number_rows``, which numbers large classes in
parallel; ``DataFrame.sample`` is not used because it cannot give an exact size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbench.operators.ranking import hash_bucket, number_rows

SAMPLE_SALT = "sample"
BALANCE_SALT = "balance"


def seeded_hash(key: str | Column, seed: int, salt: str) -> Column:
    c = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(salt), F.lit(int(seed)), c)


def sample_labels(labels: DataFrame, n: int, seed: int = 42, key: str = "claim_id") -> DataFrame:
    """``min(n, population)`` distinct rows drawn uniformly without replacement; ``n <= 0``
    returns the whole population. ``labels`` holds one row per key."""
    if n <= 0:
        return labels
    hashed = labels.withColumn("_draw", seeded_hash(key, seed, SAMPLE_SALT))
    numbered = number_rows(
        hashed,
        order=[F.col("_draw").asc(), F.col(key).asc()],
        bucket=hash_bucket("_draw"),
        position="_position",
        group_size=None,
        limit=int(n),
    )
    return numbered.drop("_draw", "_position")


def balance_classes(labels: DataFrame, seed: int = 42, key: str = "claim_id", label: str = "label") -> DataFrame:
    """Downsample the larger class to the size of the smaller one.

    With p positives and q negatives, m = min(p, q) rows of each class are kept: all of the
    smaller class and m seeded, uniform draws of the larger. An empty class leaves nothing.
    The class sizes come from the small per-bucket count table and are never collected.
    """
    everything = Window.partitionBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    smaller = F.least(
        F.coalesce(F.sum(F.when(F.col(label) == 1, F.col("_n"))).over(everything), F.lit(0)),
        F.coalesce(F.sum(F.when(F.col(label) == 0, F.col("_n"))).over(everything), F.lit(0)),
    )
    hashed = labels.withColumn("_draw", seeded_hash(key, seed, BALANCE_SALT))
    numbered = number_rows(
        hashed,
        order=[F.col("_draw").asc(), F.col(key).asc()],
        bucket=hash_bucket("_draw"),
        by=[label],
        position="_position",
        group_size=None,
        limit=smaller,
    )
    return numbered.drop("_draw", "_position")
