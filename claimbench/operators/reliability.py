"""How far scores and figures can be trusted: repeated scorings and confidence intervals."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbench.functions.scores import DEFAULT_THRESHOLD, parse_score, predict
from claimbench.operators.metrics import confusion_counts, metrics_from_counts

FIGURES = ("precision", "recall", "f1", "accuracy")
CELLS = ("tp", "tn", "fp", "fn")


def score_stability(jobs: DataFrame, results: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per standard, how much scores and predictions of one claim differ between its scorings.

    A scoring is a job with a result for the standard, read from its greatest score text.
    Claims scored once say nothing and are left out; every other claim weighs the same.
    Differing pairs follow from the number of positive predictions, so no pairs are built.
    """
    j = jobs.where(F.col("claim_id").isNotNull()).select(F.col("id").alias("job_id"), "claim_id")
    r = results.where(F.col("standard").isNotNull()).select("job_id", "standard", "essentiality_likelihood")
    scorings = j.join(r, "job_id").groupBy("job_id", "claim_id", "standard").agg(F.max("essentiality_likelihood").alias("text"))
    scored = scorings.select("claim_id", "standard", parse_score("text").alias("score")).withColumn("prediction", predict("score", threshold))
    per_claim = scored.groupBy("claim_id", "standard").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("prediction").alias("k"),
        F.stddev_samp(F.when(F.col("score").between(0.0, 1.0), F.col("score"))).alias("deviation"),
    )
    n, k = F.col("n").cast("double"), F.col("k").cast("double")
    return per_claim.where("n >= 2").groupBy("standard").agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.sum("n").alias("n_scorings"),
        F.count_if((F.col("k") > 0) & (F.col("k") < F.col("n"))).alias("n_mixed"),
        F.avg(2 * k * (n - k) / (n * (n - 1))).alias("disagreement"),
        F.avg("deviation").alias("mean_deviation"),
    )


def metric_intervals(
    scored: DataFrame,
    claims: DataFrame,
    by: Sequence[str] = ("standard",),
    draws: int = 4000,
    seed: int = 42,
    level: float = 0.95,
) -> DataFrame:
    """Bootstrap confidence intervals of precision, recall, F1 and accuracy per group of ``by``.

    Claims of one patent are alike, so whole patents are drawn, as many as there are, with
    replacement; a claim without a patent is drawn alone. Patents with the same four outcome
    counts are interchangeable: a draw only needs how often each distinct combination comes
    up, which is one multinomial number per combination however many patents there are.
    The draws are split over tasks, each with its own seed, so a rerun gives the same rows.
    """
    by = list(by)
    patents = claims.groupBy(F.col("id").alias("claim_id")).agg(F.max("patent_id").alias("patent_id"))
    owned = scored.select(*by, "claim_id", "label", "prediction").join(patents, "claim_id", "left")
    lone = F.when(F.col("patent_id").isNull(), F.col("claim_id")).alias("lone_claim")
    groups = confusion_counts(owned.select(*by, "patent_id", lone, "label", "prediction"), [*by, "patent_id", "lone_claim"])
    kinds = groups.groupBy(*by, *CELLS).agg(F.count(F.lit(1)).alias("n_groups"))

    block = 100
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in scored.select(*by).schema.fields)
    columns = [*by, *CELLS]
    cells = list(CELLS)

    # Defined here so the function travels to the Python workers by value.
    def draw(key, pdf):
        """One block of draws of one group: the summed outcome counts of each draw."""
        pdf = pdf.sort_values(cells)
        vectors, weights = pdf[cells].to_numpy(), pdf["n_groups"].to_numpy()
        total = int(weights.sum())
        rng = np.random.default_rng([seed, int(key[-1])])
        sums = [rng.multinomial(total, weights / total) @ vectors for _ in range(block)]
        out = pd.DataFrame(sums, columns=cells)
        for name, value in zip(by, key):
            out[name] = value
        return out[columns]

    blocks = F.explode(F.sequence(F.lit(1), F.lit(-(-draws // block)))).alias("block")
    schema = f"{key_schema}, {', '.join(f'{c} bigint' for c in CELLS)}"
    drawn = metrics_from_counts(kinds.select("*", blocks).groupBy(*by, "block").applyInPandas(draw, schema), by)
    tail = (1 - level) / 2
    bounds = drawn.groupBy(*by).agg(*[F.percentile(f, F.array(F.lit(tail), F.lit(1 - tail))).alias(f"{f}_bounds") for f in FIGURES])

    totals = kinds.groupBy(*by).agg(*[F.sum(F.col(c) * F.col("n_groups")).alias(c) for c in CELLS], F.sum("n_groups").alias("n_groups"))
    figures = metrics_from_counts(totals, [*by, "n_groups"]).join(bounds, by)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("metric"),
                F.col(f).alias("value"),
                F.col(f"{f}_bounds")[0].alias("low"),
                F.col(f"{f}_bounds")[1].alias("high"),
            )
            for f in FIGURES
        ]
    )
    return figures.select(*by, F.col("total_records").alias("n_claims"), "n_groups", F.inline(rows)).select(
        *by, "metric", "value", "low", "high", "n_claims", "n_groups"
    )
