"""What jobs write, refuse and keep from earlier runs, on small tables written by the tests."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from claimbench.plans.defaults import Scope
from claimbench.plans.evaluation import evaluate, report_evaluation
from claimbench.plans.measurement import parse_score_strict_report
from claimbench.schemas import SOURCE_SCHEMAS
from claimbench.sources.tables import load_tables
from claimbench.streaming.latest_scores import stream_latest_scores, stream_metrics_by_standard

T0 = dt.datetime(2026, 3, 1)


def write_tables(spark, root, texts, claim="c1", label=1, publication="US1"):
    """One project with one labelled claim and one job that has a result for each of ``texts``."""
    rows = dict(
        projects=[("P1", "P", "o", True, T0)],
        patents=[("p1", publication)],
        project_patents=[("m1", "P1", "p1")],
        patent_claims=[(claim, "p1", 1, "text", True)],
        jobs=[("j1", claim, "m1", "b", T0)],
        job_results=[("j1", "S", text, "why", 0.5, "how") for text in texts],
        claim_labels=[(claim, "S", label)],
        label_manifests=[("M", "set", [claim], [])],
    )
    for name, schema in SOURCE_SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return str(root)


def test_streams_forget_replaced_tables(spark, tmp_path):
    root = write_tables(spark, tmp_path, ["0.9"])
    assert [r["claim_id"] for r in stream_latest_scores(spark, root).collect()] == ["c1"]
    assert [(r["tp"], r["fp"]) for r in stream_metrics_by_standard(spark, root).collect()] == [(1, 0)]
    write_tables(spark, tmp_path, ["0.8"], claim="c2", label=0)
    assert [r["claim_id"] for r in stream_latest_scores(spark, root).collect()] == ["c2"]
    assert [(r["tp"], r["fp"]) for r in stream_metrics_by_standard(spark, root).collect()] == [(0, 1)]


def test_a_stream_resumes_in_its_own_folder(spark, tmp_path):
    root = write_tables(spark, tmp_path / "source", ["0.9"])
    first = stream_latest_scores(spark, root, str(tmp_path / "work")).collect()
    assert stream_latest_scores(spark, root, str(tmp_path / "work")).collect() == first != []


def test_strict_parsing_fails_whatever_is_read(spark, tmp_path):
    root = write_tables(spark, tmp_path, ["0.9", None, " 1 "])
    assert parse_score_strict_report(spark, root).count() == 3
    write_tables(spark, tmp_path, ["0.9", "N/A"])
    for read in (lambda d: d.count(), lambda d: d.select("job_id").collect()):
        with pytest.raises(PySparkException):
            read(parse_score_strict_report(spark, root))


def test_evaluation_reports_incomplete_records_and_statistics(spark, tmp_path):
    t = load_tables(spark, write_tables(spark, tmp_path / "source", ["0.9"], publication=None))
    scope = Scope(organization="o", project="P", standard="S", start=dt.date(2026, 1, 1), end=dt.date(2026, 12, 31))
    figures = report_evaluation(evaluate(t, scope), str(tmp_path / "out")).collect()
    assert [(r["total_records"], r["tp"]) for r in figures] == [(1, 1)]
    assert [(r["job_uuid"], r["missing"]) for r in spark.read.parquet(str(tmp_path / "out/invalid_records")).collect()] == [("j1", ["publication_number"])]
    assert spark.read.parquet(str(tmp_path / "out/job_stats")).count() == 1
