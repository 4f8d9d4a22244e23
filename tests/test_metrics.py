import pytest

from claimbench.operators.metrics import (
    best_threshold,
    classification_metrics,
    confusion_counts,
    confusion_table,
    outcome_counts,
    roc_auc,
    tag_outcomes,
    threshold_sweep,
)


def scored_rows(spark, tp, tn, fp, fn):
    rows = [(1, 1)] * tp + [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn
    return spark.createDataFrame(rows, "label int, prediction int")


def test_demo_metrics(spark):
    m = classification_metrics(scored_rows(spark, 238, 112, 5, 17)).first()
    assert m["total_records"] == 372
    assert round(m["precision"], 4) == 0.9794
    assert round(m["recall"], 4) == 0.9333
    assert round(m["f1"], 4) == 0.9558
    assert round(m["accuracy"], 4) == 0.9409
    assert (m["tp"], m["tn"], m["fp"], m["fn"]) == (238, 112, 5, 17)


def test_demo_confusion_table(spark):
    table = {r["actual"]: (r["positive"], r["negative"], r["total"]) for r in confusion_table(confusion_counts(scored_rows(spark, 238, 112, 5, 17))).collect()}
    assert table == {
        "Positive": ("238 (64.0%)", "17 (4.6%)", "255 (68.5%)"),
        "Negative": ("5 (1.3%)", "112 (30.1%)", "117 (31.5%)"),
        "Total": ("243 (65.3%)", "129 (34.7%)", "372 (100.0%)"),
    }


def test_true_negatives_only_give_zero_ratios(spark):
    m = classification_metrics(scored_rows(spark, 0, 3, 0, 0)).first()
    assert (m["precision"], m["recall"], m["f1"], m["accuracy"]) == (0.0, 0.0, 0.0, 1.0)


def test_empty_scored_set(spark):
    empty = scored_rows(spark, 0, 0, 0, 0)
    assert confusion_counts(empty).collect()[0].asDict() == {"tp": 0, "tn": 0, "fp": 0, "fn": 0}
    assert classification_metrics(empty).count() == 0
    counts = {r["outcome"]: r["n"] for r in outcome_counts(confusion_counts(empty)).collect()}
    assert counts == {"FP": 0, "FN": 0, "TP": 0, "TN": 0}
    assert [r["total"] for r in confusion_table(confusion_counts(empty)).collect()] == ["0 (0.0%)"] * 3


def test_outcomes_partition_the_scored_set(spark):
    df = tag_outcomes(scored_rows(spark, 3, 2, 1, 4))
    per = {r["outcome"]: r["count"] for r in df.groupBy("outcome").count().collect()}
    assert per == {"TP": 3, "TN": 2, "FP": 1, "FN": 4}


def scored_scores(spark):
    # Made-up scored claims: (standard, label, score); null and NaN scores included.
    rows = [
        ("A", 1, 0.9), ("A", 1, 0.7), ("A", 0, 0.65), ("A", 0, 0.2), ("A", 1, None), ("A", 0, float("nan")),
        ("A", 1, 0.65), ("B", 1, 0.3), ("B", 0, 0.3), ("B", 0, 0.1),
    ]
    return spark.createDataFrame(rows, "standard string, label int, score double")


def brute_force_f1(rows, t):
    def pred(s):
        s = 0.0 if s is None else s
        return 1 if (s != s) or s > t else 0

    tp = sum(1 for _, l, s in rows if l == 1 and pred(s) == 1)
    fp = sum(1 for _, l, s in rows if l == 0 and pred(s) == 1)
    fn = sum(1 for _, l, s in rows if l == 1 and pred(s) == 0)
    return 0.0 if 2 * tp + fp + fn == 0 else 2 * tp / (2 * tp + fp + fn)


def test_best_threshold_matches_brute_force(spark):
    df = scored_scores(spark)
    rows = [tuple(r) for r in df.collect()]
    got = {r["standard"]: r for r in best_threshold(df).collect()}
    for std in ("A", "B"):
        mine = [r for r in rows if r[0] == std]
        cands = sorted({0.7} | {0.0 if s is None else s for _, _, s in mine if s is None or (s == s and abs(s) != float("inf"))})
        best = max(cands, key=lambda t: (brute_force_f1(mine, t), -t))
        assert got[std]["threshold"] == pytest.approx(best)
        assert got[std]["f1"] == pytest.approx(brute_force_f1(mine, best))
        assert got[std]["f1_at_default"] == pytest.approx(brute_force_f1(mine, 0.7))
        assert got[std]["f1"] >= got[std]["f1_at_default"]


def test_roc_auc_matches_pair_counting(spark):
    df = scored_scores(spark)
    rows = [tuple(r) for r in df.collect()]
    got = {r["standard"]: r for r in roc_auc(df).collect()}

    def eff(s):
        return float("inf") if s is not None and s != s else (0.0 if s is None else s)

    for std in ("A", "B"):
        pos = [eff(s) for st, l, s in rows if st == std and l == 1]
        neg = [eff(s) for st, l, s in rows if st == std and l == 0]
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert got[std]["auc"] == pytest.approx(wins / (len(pos) * len(neg)))


def test_threshold_sweep_is_monotone_and_matches_default(spark):
    df = scored_scores(spark).where("standard = 'A'")
    from claimbench.functions.scores import predict

    sweep = sorted(threshold_sweep(df).collect(), key=lambda r: r["threshold"])
    assert len(sweep) == 21
    flagged = [r["tp"] + r["fp"] for r in sweep]
    assert flagged == sorted(flagged, reverse=True)
    at_default = classification_metrics(df.withColumn("prediction", predict("score"))).first()
    row = [r for r in sweep if r["threshold"] == 0.7][0]
    assert (row["tp"], row["tn"], row["fp"], row["fn"]) == (at_default["tp"], at_default["tn"], at_default["fp"], at_default["fn"])
