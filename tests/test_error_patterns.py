"""Phrases behind errors, and the model on both likelihoods, against plain computations on made-up cases."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from claimbench.operators import combined_score, phrases

SCORED = "standard string, claim_id string, job_id string, essentiality_likelihood string, score double, label int, prediction int"
RESULT = "job_id string, standard string, essentiality_likelihood string, essentiality_reasoning string, implementation_likelihood double"


def plain_phrases(cases):
    """All phrases of every length, counted one by one."""
    found = []
    for outcome, prediction in (("FP", 1), ("FN", 0)):
        holds = defaultdict(lambda: [0, 0])
        totals = [0, 0]
        for label, predicted, words in cases:
            if predicted == prediction:
                right = int(label == predicted)
                totals[right] += 1
                for phrase in {tuple(words[i:j]) for i in range(len(words)) for j in range(i + 2, len(words) + 1)}:
                    holds[phrase][right] += 1
        every = {p: tuple(n) for p, n in holds.items()}
        longer = {(p[k : len(p) - 1 + k], n) for p, n in every.items() for k in (0, 1)}
        n_a, n_b = totals
        for phrase, (a, b) in every.items():
            if a >= 3 and a / n_a >= 0.01 and a / n_a > b / n_b and (phrase, (a, b)) not in longer:
                share = (a + b) / (n_a + n_b)
                pairs = [(a, n_a * share), (n_a - a, n_a * (1 - share)), (b, n_b * share), (n_b - b, n_b * (1 - share))]
                found.append((outcome, " ".join(phrase), a, b, round(2 * sum(x * math.log(x / e) for x, e in pairs if x), 6)))
    return {o: sorted((x for x in found if x[0] == o), key=lambda x: (-x[4], x[1]))[:100] for o in ("FP", "FN")}


def test_phrases_match_counting_all(spark, tmp_path):
    rng = random.Random(8)
    scored, results, cases = [], [], []
    for i in range(90):
        label, prediction = rng.randint(0, 1), rng.randint(0, 1)
        words = [rng.choice("abcd") for _ in range(rng.randint(0, 9))] + ["the", "same", "long", "ending"] * (label != prediction and i % 2)
        scored.append(("S", f"c{i}", f"j{i}", None if i % 7 else "1", None, label, prediction))
        results.append((f"j{i}", "S", None if i % 7 else "1", "; ".join(words).upper(), None))
        cases.append((label, prediction, words))
    # Another text of the same job, and a standard without right cases.
    results += [("j1", "S", "0", "a b a b a b", None), ("x", "T", "1", "a b", None)]
    scored += [("T", f"x{i}", "x", "1", 1.0, 0, 1) for i in range(1)]
    found = phrases.error_phrases(spark.createDataFrame(scored, SCORED), spark.createDataFrame(results, RESULT), str(tmp_path / "out")).collect()
    wanted = plain_phrases(cases)
    assert {tuple(r) for r in found} == {("S", *x) for rows in wanted.values() for x in rows}
    assert ("FP" in {r["outcome"] for r in found}) and any(r["phrase"] == "the same long ending" for r in found)


def test_model_is_the_best_one(spark, tmp_path):
    rng = np.random.default_rng(2)
    e, i = rng.random(400).round(2), rng.random(400)
    label = (rng.random(400) < 1 / (1 + np.exp(3 - 2 * e - 5 * i))).astype(int)
    scored = [("S", f"c{n}", f"j{n}", str(e[n]), float(e[n]), int(label[n]), 0) for n in range(400)]
    results = [(f"j{n}", "S", str(e[n]), None, float(i[n])) for n in range(400)] + [("j0", "S", str(e[0]), None, float(i[0]) / 2), ("j1", "S", "other", None, 0.999)]
    # Likelihoods outside of 0 to 1 don't count, nor does a standard with one label.
    scored += [("S", "odd", "odd", "7", 7.0, 1, 1), ("S", "none", "none", "1", 1.0, 1, 1), ("T", "t", "t", "1", 1.0, 1, 1)]
    results += [("odd", "S", "7", None, 0.5), ("none", "S", "1", None, None), ("t", "T", "1", None, 0.5)]
    rows = combined_score.combined_score_model(spark.createDataFrame(scored, SCORED), spark.createDataFrame(results, RESULT), str(tmp_path / "out")).collect()
    assert [(r["standard"], r["n_claims"]) for r in rows] == [("S", 400)]
    row = rows[0]

    def loss(b):
        z = b[0] + b[1] * e + b[2] * i
        return np.logaddexp(0, -z * (2 * label - 1)).sum() + (b[1] ** 2 + b[2] ** 2) / 2

    best = np.array([row["intercept"], row["weight_e"], row["weight_i"]])
    assert all(loss(best) < loss(best + step) for k in range(3) for step in (np.eye(3)[k] * 1e-3, -np.eye(3)[k] * 1e-3))
    assert row["accuracy_cutoff"] == pytest.approx(np.mean((e > 0.7) == label)) and row["accuracy_model"] > row["accuracy_cutoff"] + 0.1
    assert 0.75 < row["f1_model"] < 1


def test_one_claim_of_a_label(spark, tmp_path):
    scored = spark.createDataFrame([("S", f"c{n}", f"j{n}", "0.5", 0.5, int(n == 0), 0) for n in range(6)], SCORED)
    results = spark.createDataFrame([(f"j{n}", "S", "0.5", None, 0.5) for n in range(6)], RESULT)
    row = combined_score.combined_score_model(scored, results, str(tmp_path / "out")).first()
    # No model without the only essential claim can find it.
    assert row["f1_model"] == 0.0 and row["accuracy_model"] == pytest.approx(5 / 6)
