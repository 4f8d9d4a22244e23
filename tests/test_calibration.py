import random

import pytest
from pyspark.sql import functions as F

from claimbench.operators.calibration import apply_calibration, brier_scores, fit_isotonic, holdout_fraction, score_points

SCHEMA = "claim_id string, standard string, score double, label int"


def steps_of(spark, rows):
    steps = fit_isotonic(score_points(spark.createDataFrame(rows, SCHEMA)))
    return steps, [(r["score_from"], r["score_to"], r["probability"], r["n"]) for r in steps.orderBy("score_from").collect()]


def test_isotonic_calibration_beats_raw_scores_on_held_out_claims(spark):
    # Made-up scored claims whose true essential rate is score squared, so raw scores are
    # overconfident and a calibration should help.
    rnd = random.Random(11)
    rows = []
    for i in range(20000):
        s = rnd.random()
        rows.append((f"c{i}", "S", s, 1 if rnd.random() < s * s else 0))
    rows.append(("c-null", "S", None, 0))
    scored = spark.createDataFrame(rows, SCHEMA).withColumn("_u", holdout_fraction("claim_id", 3))
    train, test = score_points(scored.where("_u >= 0.2")), score_points(scored.where("_u < 0.2"))
    steps = fit_isotonic(train)
    got = steps.orderBy("score_from").collect()
    probs = [r["probability"] for r in got]
    assert len(got) > 10 and probs == sorted(set(probs))
    assert all(a["score_to"] < b["score_from"] for a, b in zip(got, got[1:]))
    positives, n = train.agg(F.sum("positives"), F.sum("n")).first()
    assert sum(r["n"] for r in got) == n
    assert sum(r["probability"] * r["n"] for r in got) == pytest.approx(positives)
    report = brier_scores(apply_calibration(test, steps)).first()
    assert report["n_test"] == len(rows) - n and report["brier_calibrated"] < report["brier_raw"]


def test_pooling_matches_a_hand_worked_case(spark):
    # Scores 0.1, 0.2, 0.3 with positive rates 0.5, 0.0, 1.0: the first two pool to 0.25.
    rows = [("a", "S", 0.1, 1), ("b", "S", 0.1, 0), ("c", "S", 0.2, 0), ("d", "S", 0.2, 0), ("e", "S", 0.3, 1)]
    assert steps_of(spark, rows)[1] == [(0.1, 0.2, 0.25, 4), (0.3, 0.3, 1.0, 1)]


def test_close_and_large_scores_keep_their_order(spark):
    rows = [("a", "S", 0.500001, 0), ("b", "S", 0.500002, 1), ("c", "S", 0.500002, 0), ("d", "S", 85.0, 1)]
    steps, got = steps_of(spark, rows)
    assert got == [(0.500001, 0.500001, 0.0, 1), (0.500002, 0.500002, 0.5, 2), (85.0, 85.0, 1.0, 1)]
    asked = [("below", "S", -3.0, 0), ("null", "S", None, 0), ("first", "S", 0.5000015, 0), ("second", "S", 0.7, 0), ("last", "S", 85.0, 0), ("nan", "S", float("nan"), 0), ("other", "T", 0.5, 0)]
    found = apply_calibration(spark.createDataFrame(asked, SCHEMA), steps).collect()
    assert {r["claim_id"]: r["calibrated"] for r in found} == {"below": 0.0, "null": 0.0, "first": 0.0, "second": 0.5, "last": 1.0, "nan": 1.0, "other": None}


def test_nan_is_above_every_number(spark):
    nan = float("nan")
    steps, got = steps_of(spark, [("a", "S", 0.2, 0), ("b", "S", nan, 1)])
    assert got[0] == (0.2, 0.2, 0.0, 1) and str(got[1]) == "(nan, nan, 1.0, 1)"
    asked = spark.createDataFrame([("high", "S", 5.0, 0), ("nan", "S", nan, 0)], SCHEMA)
    assert {r["claim_id"]: r["calibrated"] for r in apply_calibration(asked, steps).collect()} == {"high": 0.0, "nan": 1.0}
