"""Learning calibrated probabilities of essentiality from raw scores.

Per standard, an isotonic (non-decreasing) step function maps a score to the observed rate
of essential claims. The fit needs only the order of the scores, so they are used exactly as
the evaluation reads them: null counts 0.0 and NaN is above every number.

Scored claims are first reduced to positives and totals per distinct score. Neighbouring scores
whose rates fall are then pooled, at first within slices of the score range, in parallel, and
then across them; pooling in two steps gives the same blocks as pooling all at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbench.operators.ranking import double_bucket

#: Bits of the number of a slice of the score range.
SLICE_BITS = 12


def as_likelihood(score: Column) -> Column:
    """The nearest number from 0 to 1; NaN becomes 1."""
    return F.when(F.isnan(score), F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)))


def holdout_fraction(key: str | Column, seed: int) -> Column:
    """A reproducible uniform number in [0, 1) per key, for splitting train and test."""
    c = F.col(key) if isinstance(key, str) else key
    return (F.xxhash64(F.lit("holdout"), F.lit(int(seed)), c).bitwiseAND(F.lit(0xFFFFFFFF))).cast("double") / F.lit(float(1 << 32))


def score_points(scored: DataFrame, by: Sequence[str] = ("standard",)) -> DataFrame:
    """Positives and claims per group and distinct score: by columns, score, positives, n."""
    return scored.groupBy(*by, F.coalesce("score", F.lit(0.0)).alias("score")).agg(
        F.sum(F.col("label").cast("long")).alias("positives"), F.count(F.lit(1)).alias("n")
    )


def fit_isotonic(points: DataFrame, by: Sequence[str] = ("standard",)) -> DataFrame:
    """Isotonic steps per group: by columns, score_from, score_to (the first and last score
    pooled in the step), probability and n."""
    by = list(by)
    blocks = points.select(*by, double_bucket("score", SLICE_BITS).alias("slice"), F.col("score").alias("score_from"), F.col("score").alias("score_to"), "positives", "n")

    # Defined here so the function travels to the Python workers by value.
    def pool(pdf):
        """Pool neighbouring blocks until their rates rise."""
        pdf = pdf.sort_values("score_from")
        kept = []
        for at, (positives, n) in enumerate(zip(pdf["positives"].tolist(), pdf["n"].tolist())):
            first = at
            while kept and kept[-1][2] * n >= positives * kept[-1][3]:
                first, _, more_positives, more = kept.pop()
                positives, n = positives + more_positives, n + more
            kept.append((first, at, positives, n))
        first, last, positives, n = (np.array(x) for x in zip(*kept))
        pooled = pdf.iloc[first].reset_index(drop=True)
        return pooled.assign(score_to=pdf["score_to"].to_numpy()[last], positives=positives, n=n)

    # Pandas hands NaN back as null, which columns of this schema may hold.
    schema = ", ".join(f"`{name}` {kind}" for name, kind in blocks.dtypes)
    for keys in ([*by, "slice"], by):
        blocks = blocks.groupBy(*keys).applyInPandas(pool, schema)
    score_from, score_to = (F.coalesce(c, F.lit(float("nan"))).alias(c) for c in ("score_from", "score_to"))
    return blocks.select(*by, score_from, score_to, (F.col("positives") / F.col("n")).alias("probability"), "n")


def apply_calibration(scored: DataFrame, steps: DataFrame, by: Sequence[str] = ("standard",), out: str = "calibrated") -> DataFrame:
    """Add the calibrated probability of each row's score (null when its group has no fit).

    A step holds from its first score up to the next step's; scores below all steps take the first.
    """
    in_order = Window.partitionBy(*by).orderBy("score_from")
    ranges = steps.select(
        *by,
        F.col("probability").alias(out),
        F.when(F.row_number().over(in_order) > 1, F.col("score_from")).alias("_from"),
        F.lead("score_from").over(in_order).alias("_next"),
    )
    slices = F.sequence(F.coalesce(double_bucket("_from", SLICE_BITS), F.lit(0)), F.coalesce(double_bucket("_next", SLICE_BITS), F.lit(1 << SLICE_BITS)))
    ranges = ranges.withColumn("_slice", F.explode(slices)).alias("ranges")
    rows = scored.withColumn("_score", F.coalesce("score", F.lit(0.0))).withColumn("_slice", double_bucket("_score", SLICE_BITS)).alias("rows")
    same = [F.col(f"rows.{c}") == F.col(f"ranges.{c}") for c in [*by, "_slice"]]
    inside = (F.col("_from").isNull() | (F.col("_score") >= F.col("_from"))) & (F.col("_next").isNull() | (F.col("_score") < F.col("_next")))
    return rows.join(ranges, [*same, inside], "left").select("rows.*", out).drop("_score", "_slice")


def brier_scores(points: DataFrame, by: Sequence[str] = ("standard",), calibrated: str = "calibrated") -> DataFrame:
    """Mean squared error, over the claims of all points, of the raw score (read as the nearest
    number from 0 to 1) and of the calibrated probability."""

    def error(p: Column) -> Column:
        misses = F.col("n") - F.col("positives")
        return F.sum(F.col("positives") * (1 - p) * (1 - p) + misses * p * p) / F.sum(F.when(p.isNotNull(), F.col("n")))

    return points.groupBy(*by).agg(
        F.sum("n").alias("n_test"), error(as_likelihood(F.col("score"))).alias("brier_raw"), error(F.col(calibrated)).alias("brier_calibrated")
    )
