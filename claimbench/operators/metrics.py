"""Classification figures over a scored set.

All figures come from one aggregate: four conditional counts per group. Ratios are
derived from those counts in a projection, so a metric report costs a single pass with
map-side partial aggregation however large the scored set. A zero denominator gives 0.0.

A scored set has ``label`` (ground truth, 0/1), ``prediction`` (0/1) and, for the
threshold-free reports, ``score`` (double; null counts as 0.0 and NaN above every number).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbench.functions.formatting import count_with_share, ratio_as_fraction, ratio_as_percent
from claimbench.functions.scores import DEFAULT_THRESHOLD, is_finite, predict
from claimbench.operators.ranking import double_bucket, running_sums

OUTCOMES = ("FP", "FN", "TP", "TN")
# Thresholds of the sweep: 0.00, 0.05, ..., 1.00.
SWEEP_THRESHOLDS = tuple(k / 20 for k in range(21))


def _cells(label: Column, prediction: Column, suffix: str = "") -> list[Column]:
    return [
        F.count_if((label == 1) & (prediction == 1)).alias(f"tp{suffix}"),
        F.count_if((label == 0) & (prediction == 0)).alias(f"tn{suffix}"),
        F.count_if((label == 0) & (prediction == 1)).alias(f"fp{suffix}"),
        F.count_if((label == 1) & (prediction == 0)).alias(f"fn{suffix}"),
    ]


def confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """tp, tn, fp, fn per group. Without groups there is always one row, zeros when empty."""
    return scored.groupBy(*by).agg(*_cells(F.col("label"), F.col("prediction")))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def precision_col() -> Column:
    return _ratio(F.col("tp"), F.col("tp") + F.col("fp"))


def recall_col() -> Column:
    return _ratio(F.col("tp"), F.col("tp") + F.col("fn"))


def f1_col() -> Column:
    return _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))


def metrics_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The nine-figure record per group; groups without records give no row."""
    total = F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")
    return (
        counts.withColumn("total_records", total.cast("bigint"))
        .where(F.col("total_records") > 0)
        .select(
            *by,
            "total_records",
            precision_col().alias("precision"),
            recall_col().alias("recall"),
            f1_col().alias("f1"),
            _ratio(F.col("tp") + F.col("tn"), F.col("total_records")).alias("accuracy"),
            F.col("tp").cast("bigint").alias("tp"),
            F.col("tn").cast("bigint").alias("tn"),
            F.col("fp").cast("bigint").alias("fp"),
            F.col("fn").cast("bigint").alias("fn"),
        )
    )


def classification_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return metrics_from_counts(confusion_counts(scored, by), by)


def precision_recall_f1(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return classification_metrics(scored, by).select(*by, "precision", "recall", "f1")


def confusion_table(counts: DataFrame) -> DataFrame:
    """Actual (rows) by predicted (columns) with margins; each cell is ``count (share%)``
    of the grand total."""
    total = F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")

    def row(name: str, pos: Column, neg: Column) -> Column:
        return F.struct(
            F.lit(name).alias("actual"),
            count_with_share(pos, total).alias("positive"),
            count_with_share(neg, total).alias("negative"),
            count_with_share(pos + neg, total).alias("total"),
        )

    rows = F.array(
        row("Positive", F.col("tp"), F.col("fn")),
        row("Negative", F.col("fp"), F.col("tn")),
        row("Total", F.col("tp") + F.col("fp"), F.col("fn") + F.col("tn")),
    )
    return counts.select(F.inline(rows))


def outcome_counts(counts: DataFrame) -> DataFrame:
    """The size of each outcome group, all four present."""
    rows = F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o.lower()).cast("bigint").alias("n")) for o in OUTCOMES])
    return counts.select(F.inline(rows))


def format_metrics(metrics: DataFrame, style: str = "percent") -> DataFrame:
    """The four ratios as text: ``97.94%`` (percent) or ``0.9794`` (fraction)."""
    fmt = ratio_as_percent if style == "percent" else ratio_as_fraction
    if style not in ("percent", "fraction"):
        raise ValueError("style must be 'percent' or 'fraction'")
    return metrics.select(*[fmt(c).alias(c) for c in ("precision", "recall", "f1", "accuracy")])


def threshold_sweep(scored: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS, by: Sequence[str] = ()) -> DataFrame:
    """Metrics at each threshold, from one pass: four conditional counts per threshold."""
    label = F.col("label")
    aggs = []
    for i, t in enumerate(thresholds):
        aggs.extend(_cells(label, predict("score", t), f"_{i}"))
    counts = scored.groupBy(*by).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                *[F.col(f"{c}_{i}").alias(c) for c in ("tp", "tn", "fp", "fn")],
            )
            for i, t in enumerate(thresholds)
        ]
    )
    exploded = counts.select(*by, F.inline(rows))
    return metrics_from_counts(exploded, [*by, "threshold"])


def _score_value_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Positives and negatives per distinct effective score (null counts as 0.0)."""
    return scored.groupBy(*by, F.coalesce(F.col("score"), F.lit(0.0)).alias("s")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )


def best_threshold(scored: DataFrame, by: Sequence[str] = ("standard",), default: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The cut-off with the highest F1 per group (ties to the smallest), its precision,
    recall and F1, and F1 at the default cut-off.

    Candidates are the default and every distinct finite effective score. Counts above a
    candidate come from running sums over the distinct scores of a group, computed per
    score bucket in parallel (``ranking.running_sums``).
    """
    by = list(by)
    values = _score_value_counts(scored, by)
    default_rows = values.select(*by).distinct().select(*by, F.lit(float(default)).alias("s"), F.lit(0).cast("bigint").alias("pos"), F.lit(0).cast("bigint").alias("neg"))
    values = values.unionByName(default_rows).groupBy(*by, "s").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    summed = running_sums(values, "s", double_bucket("s"), ["pos", "neg"], by)
    curve = summed.select(
        *by,
        F.col("s").alias("threshold"),
        (F.col("pos_total") - F.col("pos_upto")).alias("tp"),
        (F.col("neg_total") - F.col("neg_upto")).alias("fp"),
        F.col("pos_upto").alias("fn"),
    ).where(is_finite(F.col("threshold")) | (F.col("threshold") == F.lit(float(default))))
    curve = curve.select(*by, "threshold", f1_col().alias("f1"), precision_col().alias("precision"), recall_col().alias("recall"))
    best = curve.groupBy(*by).agg(
        F.max(F.struct(F.col("f1"), (-F.col("threshold")).alias("_neg_t"), "threshold", "precision", "recall")).alias("_best"),
        F.max(F.when(F.col("threshold") == F.lit(float(default)), F.col("f1"))).alias("f1_at_default"),
    )
    return best.select(
        *by,
        F.col("_best.threshold").alias("threshold"),
        F.col("_best.f1").alias("f1"),
        F.col("_best.precision").alias("precision"),
        F.col("_best.recall").alias("recall"),
        "f1_at_default",
    )


def roc_auc(scored: DataFrame, by: Sequence[str] = ("standard",)) -> DataFrame:
    """Probability that a positive outscores a negative, ties counting one half.

    Computed from positives and negatives per distinct score and the number of negatives
    at or below each score (the Mann-Whitney statistic), never from pairs; the running
    counts are computed per score bucket in parallel.
    """
    by = list(by)
    values = _score_value_counts(scored, by)
    summed = running_sums(values, "s", double_bucket("s"), ["neg"], by)
    neg_below = F.col("neg_upto") - F.col("neg")
    agg = summed.groupBy(*by).agg(
        F.sum("pos").alias("n_positive"),
        F.sum("neg").alias("n_negative"),
        F.sum(F.col("pos").cast("double") * (neg_below + F.col("neg") * F.lit(0.5))).alias("_wins"),
    )
    return agg.where((F.col("n_positive") > 0) & (F.col("n_negative") > 0)).select(
        *by,
        F.col("n_positive").cast("bigint").alias("n_positive"),
        F.col("n_negative").cast("bigint").alias("n_negative"),
        (F.col("_wins") / (F.col("n_positive").cast("double") * F.col("n_negative").cast("double"))).alias("auc"),
    )


def calibration_bins(scored: DataFrame, by: Sequence[str] = ("standard",), bands: int = 10) -> DataFrame:
    """Observed positive rate per score band; only finite scores within [0, 1] count."""
    s = F.col("score")
    in_range = scored.where(is_finite(s) & (s >= 0) & (s <= 1))
    band = F.least(F.floor(s * F.lit(bands)), F.lit(bands - 1)).cast("int")
    return in_range.groupBy(*by, band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(s).alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("positive_rate"),
    )


def label_coverage(selected: DataFrame, labels: DataFrame, key: str = "claim_id") -> DataFrame:
    """Selected rows and claims, and how many carry a label, in total and per class."""
    joined = selected.join(labels.select(key, F.col("label").alias("_label")), key, "left")
    return joined.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(key).alias("n_claims"),
        F.count_if(F.col("_label").isNotNull()).alias("n_labelled"),
        F.count_if(F.col("_label") == 1).alias("n_positive"),
        F.count_if(F.col("_label") == 0).alias("n_negative"),
    )


def tag_outcomes(scored: DataFrame) -> DataFrame:
    """Add ``outcome``: FP, FN, TP or TN."""
    label, pred = F.col("label"), F.col("prediction")
    outcome = (
        F.when((label == 0) & (pred == 1), F.lit("FP"))
        .when((label == 1) & (pred == 0), F.lit("FN"))
        .when((label == 1) & (pred == 1), F.lit("TP"))
        .otherwise(F.lit("TN"))
    )
    return scored.withColumn("outcome", outcome)


def prediction_name(threshold: float) -> str:
    return f"is_predicted_ess_above_{threshold:g}"


def evaluation_table(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The scored rows laid out for case review: ``label`` becomes ``expected_essentiality`` and
    ``prediction`` becomes ``is_predicted_ess_above_<threshold>``. Applied last, because the
    dotted name needs backticks in any later expression."""
    return scored.withColumnsRenamed({"label": "expected_essentiality", "prediction": prediction_name(threshold)})
