"""Whether both likelihoods of a scoring together predict essentiality better than the cut-off on one.

A logistic regression per standard, fitted by reweighted least squares: every round is one aggregate of
nine sums per model over all claims, and only these sums reach the driver. Models that leave out a
fifth of the claims are fitted in the same rounds and judge the claims they haven't seen.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbench.functions.scores import DEFAULT_THRESHOLD
from claimbench.operators.metrics import confusion_counts, metrics_from_counts
from claimbench.session import stored

FOLDS, ROUNDS = 5, 100
#: Weight of the squared weights in what is minimised; the intercept is free.
RIDGE = np.diag([0.0, 1.0, 1.0])
TERMS = ("1", "e", "i")


def likelihood_points(scored: DataFrame, results: DataFrame) -> DataFrame:
    """(standard, label, e, i, fold) of each scored claim with both likelihoods between 0 and 1.

    i is the greatest implementation likelihood among the chosen job's results with the chosen score text.
    """
    r = results.select(F.col("job_id").alias("_job"), F.col("standard").alias("_standard"), F.col("essentiality_likelihood").alias("_text"), "implementation_likelihood")
    same = (F.col("job_id") == F.col("_job")) & (F.col("standard") == F.col("_standard")) & F.col("essentiality_likelihood").eqNullSafe(F.col("_text"))
    found = scored.join(r, same).groupBy("standard", "claim_id", "label", F.col("score").alias("e")).agg(F.max("implementation_likelihood").alias("i"))
    return found.where("e BETWEEN 0 AND 1 AND i BETWEEN 0 AND 1").select("standard", "label", "e", "i", F.pmod(F.xxhash64("claim_id"), F.lit(FOLDS)).cast("int").alias("fold"))


def fit_models(points: DataFrame) -> dict[tuple[str, int], np.ndarray]:
    """(intercept, weight of e, weight of i) per standard and left-out fold; fold ``FOLDS`` leaves out none.

    Where only one label is left to learn from, the model always predicts it.
    """
    spark = points.sparkSession
    tallies = {(r["standard"], r["fold"]): (r["n"], r["positive"]) for r in points.groupBy("standard", "fold").agg(F.count("*").alias("n"), F.sum("label").alias("positive")).collect()}
    models, moving = {}, set()
    for standard in {s for s, _ in tallies}:
        for left_out in range(FOLDS + 1):
            n, positive = np.sum([t for (s, fold), t in tallies.items() if s == standard and fold != left_out] or [(0, 0)], axis=0)
            if 0 < positive < n:
                models[standard, left_out] = np.array([np.log(positive / (n - positive)), 0.0, 0.0])
                moving.add((standard, left_out))
            else:
                models[standard, left_out] = np.array([40.0 if positive else -40.0, 0.0, 0.0])

    p = 1 / (1 + F.exp(-(F.col("b0") + F.col("b1") * F.col("e") + F.col("b2") * F.col("i"))))
    pairs = [(j, k) for j in range(3) for k in range(j, 3)]
    slopes = [F.sum((F.col("label") - p) * F.expr(x)).alias(f"g{j}") for j, x in enumerate(TERMS)]
    bends = [F.sum(p * (1 - p) * F.expr(TERMS[j]) * F.expr(TERMS[k])).alias(f"h{j}{k}") for j, k in pairs]
    for _ in range(ROUNDS):
        if not moving:
            return models
        now = spark.createDataFrame([(*key, *map(float, models[key])) for key in sorted(moving)], "standard string, left_out int, b0 double, b1 double, b2 double")
        for row in points.join(now, "standard").where("fold != left_out").groupBy("standard", "left_out").agg(*slopes, *bends).collect():
            key, bend = (row["standard"], row["left_out"]), np.zeros((3, 3))
            for j, k in pairs:
                bend[j, k] = bend[k, j] = row[f"h{j}{k}"]
            step = np.linalg.solve(bend + RIDGE, np.array([row[f"g{j}"] for j in range(3)]) - RIDGE @ models[key])
            # Long steps may lead away from the solution.
            models[key] = models[key] + step / max(1.0, np.abs(step).max() / 4)
            if np.abs(step).max() < 1e-9:
                moving.discard(key)
    raise RuntimeError("the models did not settle")


def combined_score_model(scored: DataFrame, results: DataFrame, folder: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per standard with claims of both labels: the model, and F1 and accuracy of the cut-off and of the model.

    Every claim is judged by a model that was fitted without it. A working table is written below ``folder``.
    """
    points = stored(likelihood_points(scored, results), f"{folder}/points")
    both = points.groupBy("standard").agg(F.count("*").alias("n_claims"), F.min("label").alias("least"), F.max("label").alias("most")).where("least < most")
    points = points.join(both.select("standard"), "standard", "left_semi")
    models = fit_models(points)
    table = points.sparkSession.createDataFrame([(*key, *map(float, b)) for key, b in models.items()], "standard string, left_out int, intercept double, weight_e double, weight_i double")

    judged = points.join(table.withColumnRenamed("left_out", "fold"), ["standard", "fold"])
    above = {"cutoff": F.col("e") > threshold, "model": F.col("intercept") + F.col("weight_e") * F.col("e") + F.col("weight_i") * F.col("i") > 0}
    out = both.select("standard", "n_claims").join(table.where(F.col("left_out") == FOLDS).drop("left_out"), "standard")
    for name, prediction in above.items():
        figures = metrics_from_counts(confusion_counts(judged.withColumn("prediction", prediction.cast("int")), ["standard"]), ["standard"])
        out = out.join(figures.select("standard", F.col("f1").alias(f"f1_{name}"), F.col("accuracy").alias(f"accuracy_{name}")), "standard")
    return out
