"""Hand-worked cases of coverage, repeatability, confidence intervals and chosen evaluations."""

import datetime as dt
import json

import numpy as np
import pytest

from claimbench.__main__ import main
from claimbench.operators.coverage import evaluation_funnel, patent_essentiality
from claimbench.operators.reliability import metric_intervals, score_stability
from claimbench.plans.defaults import Scope
from claimbench.plans.evaluation import write_evaluation
from claimbench.plans.labelling import import_label_sheets
from test_cases import T0, base_rows, tables


def result(job, text, standard="S"):
    return (job, standard, text, None, None, None)


def test_funnel_loses_a_claim_at_each_filter(spark, tmp_path):
    rows = base_rows(5)
    rows["patent_claims"][3] = ("c3", "p1", 4, "dependent", False)
    rows["claim_labels"] = [(f"c{i}", "S", 1) for i in range(5)] + [("c0", "S", 0), ("q0", "T", 2)]
    # c0 has no job, c1 no result for S, c2 only a job before the period, c3 is dependent.
    rows["jobs"] = [(f"j{i}", f"c{i}", None, "b", T0) for i in (1, 3, 4)] + [("j2", "c2", None, "b", dt.datetime(2020, 1, 1)), ("j5", "c4", None, "b", T0)]
    rows["job_results"] = [result("j1", "1", "T")] + [result(f"j{i}", "1") for i in (2, 3, 4, 4, 5)]
    found = evaluation_funnel(tables(spark, tmp_path, **rows), "o1", dt.date(2026, 1, 1), dt.date(2026, 12, 31))
    assert [tuple(r) for r in found.collect()] == [("P", "S", 5, 4, 3, 2, 1)]


def test_patents_are_essential_through_one_claim(spark, tmp_path):
    rows = base_rows(3)
    rows["jobs"] = [("j0", "c0", None, "b", T0), ("j1", "c1", None, "b", T0), ("jx", "q0", None, "b", T0)]
    rows["job_results"] = [result("j0", "0.9"), result("j1", "HIGH"), result("jx", None)]
    rows["claim_labels"] = [("c2", "S", 1), ("c0", "S", 0), ("x0", "S", 1)]
    found = patent_essentiality(tables(spark, tmp_path, **rows)).orderBy("project_id").collect()
    assert [tuple(r) for r in found] == [("P1", "S", "p1", "US1B1", 3, 2, 1, 0.9, 1), ("Q1", "S", "p3", "US3B1", 1, 1, 0, None, None)]


def test_repeated_scorings_weigh_each_claim_alike(spark, tmp_path):
    rows = base_rows(3)
    texts = {"c0": ["0.9", "0.8", "0.1"], "c1": ["0.2", "85"], "c2": ["0.5"]}
    rows["jobs"] = [(f"{c}-{i}", c, None, "b", T0) for c, found in texts.items() for i in range(len(found))]
    rows["job_results"] = [result(f"{c}-{i}", text) for c, found in texts.items() for i, text in enumerate(found)] + [result("c0-0", None)]
    t = tables(spark, tmp_path, **rows)
    row = score_stability(t.jobs, t.job_results).first()
    # c0: two of three pairs differ; c1: its only pair does, with one score within 0 to 1.
    assert (row["n_claims"], row["n_scorings"], row["n_mixed"]) == (2, 5, 2)
    assert row["disagreement"] == pytest.approx((2 / 3 + 1) / 2)
    assert row["mean_deviation"] == pytest.approx(np.std([0.9, 0.8, 0.1], ddof=1))


def test_intervals_match_drawing_whole_patents(spark):
    rng = np.random.default_rng(5)
    scored, claims, patents = [], [], []
    for p in range(150):
        rate, cells = rng.random(), []
        for c in range(int(rng.integers(1, 9))):
            label, prediction = int(rng.random() < 0.5), int(rng.random() < rate)
            scored.append(("S", f"c{p}-{c}", label, prediction))
            claims.append((f"c{p}-{c}", f"p{p}"))
            cells.append((label & prediction, (1 - label) & (1 - prediction)))
        patents.append((sum(a + b for a, b in cells), len(cells)))
    scored_rows = spark.createDataFrame(scored, "standard string, claim_id string, label int, prediction int")
    claim_rows = spark.createDataFrame(claims, "id string, patent_id string")
    found = {r["metric"]: r for r in metric_intervals(scored_rows, claim_rows).collect()}
    again = {r["metric"]: r for r in metric_intervals(scored_rows.repartition(7), claim_rows).collect()}
    assert found == again and set(found) == {"precision", "recall", "f1", "accuracy"}

    drawn = np.array(patents)[rng.integers(0, 150, (20000, 150))].sum(axis=1)
    low, high = np.percentile(drawn[:, 0] / drawn[:, 1], [2.5, 97.5])
    accuracy = found["accuracy"]
    assert accuracy["value"] == pytest.approx(sum(a for a, _ in patents) / len(scored))
    assert (accuracy["n_claims"], accuracy["n_groups"]) == (len(scored), 150)
    assert abs(accuracy["low"] - low) < 0.1 * (high - low) and abs(accuracy["high"] - high) < 0.1 * (high - low)


def test_claims_without_a_patent_are_drawn_alone(spark):
    scored = spark.createDataFrame([("S", "a", 1, 1), ("S", "b", 1, 0), ("S", "c", 0, 0)], "standard string, claim_id string, label int, prediction int")
    claims = spark.createDataFrame([("a", None), ("b", None)], "id string, patent_id string")
    assert {r["n_groups"] for r in metric_intervals(scored, claims).collect()} == {3}


def chosen_rows():
    rows = base_rows(4)
    rows["patent_claims"][0] = ("c0", "p1", None, "unnumbered", True)
    rows["claim_labels"] = [(f"c{i}", "S", int(i < 3)) for i in range(4)] + [("q0", "S", 1)]
    rows["jobs"] = [(f"j{i}", f"c{i}", None, "b", T0) for i in range(4)] + [("jq", "q0", None, "b", T0)]
    rows["job_results"] = [result(f"j{i}", "0.9") for i in range(4)] + [result("jq", "0.1")]
    return rows


def test_balanced_evaluation_reports_records_before_balancing(spark, tmp_path):
    t = tables(spark, tmp_path / "in", **chosen_rows())
    scope = Scope("o1", "P", "S", start=dt.date(2026, 1, 1), end=dt.date(2026, 12, 31), balance=True)
    out = str(tmp_path / "out")
    row = write_evaluation(t, scope, out).first()
    assert (row["total_jobs"], row["unique_patents"], row["invalid_records"]) == (4, 1, 1)
    assert (row["total_records"], row["tp"], row["fp"]) == (2, 1, 1)
    assert [r["missing"] for r in spark.read.parquet(f"{out}/invalid_records").collect()] == [["claim_number"]]
    assert spark.read.parquet(f"{out}/evaluated_claims").where("claim_text IS NOT NULL").count() == 2
    assert spark.read.parquet(f"{out}/confusion_table").count() == 3


def test_evaluation_of_nothing_is_one_row_of_zeros(spark, tmp_path):
    t = tables(spark, tmp_path / "in", **chosen_rows())
    row = write_evaluation(t, Scope("o1", "P", "unknown"), str(tmp_path / "out")).first()
    assert tuple(row) == (0, 0, 0, 0, None, None, None, None, 0, 0, 0, 0)


def test_command_line_evaluates_the_chosen_project(spark, tmp_path):
    tables(spark, tmp_path / "in", **chosen_rows())
    out = str(tmp_path / "out")
    choice = ["--organization", "o1", "--project", "Q", "--standard", "S", "--start", "2026-01-01"]
    assert main(["evaluate_project", str(tmp_path / "in"), out, *choice]) == 0
    row = spark.read.parquet(out).first()
    assert (row["total_records"], row["fn"]) == (1, 1)
    with pytest.raises(SystemExit):
        main(["metrics_by_standard", str(tmp_path / "in"), out, "--standard", "S"])


def test_sheet_exports_keep_publication_numbers(spark, tmp_path):
    # Numbers made up to hold everything that a text cell may hold.
    odd = ['US 1,"B"', " us1b1 ", "US\n1\r\nB", "back\\slash"]
    rows = base_rows(0)
    rows["patents"] = [(f"p{i}", number) for i, number in enumerate(odd)]
    rows["patent_claims"] = [(f"c{i}", f"p{i}", 1, None, True) for i in range(4)]
    t = tables(spark, tmp_path / "in", **rows)

    def export(name, cells):
        quoted = ['"' + number.replace('"', '""') + '",' + claim for number, claim in cells]
        (tmp_path / name).write_bytes("\n".join(["publication_number,claim_number", *quoted, ""]).encode())
        return str(tmp_path / name)

    paths = {
        "TRUE POSITIVES": export("positives.csv", [(number, "1") for number in odd] + [(odd[0], "1"), ("", "1"), (odd[0], ""), ("US1B1", "1")]),
        "TRUE NEGATIVES": export("negatives.csv", [(odd[0], "1")]),
    }
    out = str(tmp_path / "out")
    report = {r["label"]: tuple(r)[1:] for r in import_label_sheets(t, paths, out).collect()}
    assert report == {"TRUE POSITIVES": (8, 2, 1, 5, 4, 1), "TRUE NEGATIVES": (1, 0, 0, 1, 1, 1)}
    saved = [json.loads(line)["claim_id"] for file in (tmp_path / "out/manifest/label=1").glob("*.json") for line in file.read_text().splitlines()]
    assert sorted(saved) == ["c0", "c0", "c1", "c2", "c3"]
