"""Hand-built cases of the evaluation rules, each on small tables written by the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimbench.operators import records as record_operators
from claimbench.operators.inspection import inspect_outcome
from claimbench.operators.joins import project_standards
from claimbench.operators.metrics import tag_outcomes
from claimbench.operators.records import invalid_job_records, job_records
from claimbench.operators.scoring import scored_claims
from claimbench.plans.defaults import Scope
from claimbench.plans.evaluation import evaluate
from claimbench.schemas import JOB_RECORD, SOURCE_SCHEMAS
from claimbench.sources.tables import load_tables

T0 = dt.datetime(2026, 3, 1)


def tables(spark, tmp_path, **rows):
    root = str(tmp_path)
    for name, schema in SOURCE_SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return load_tables(spark, root)


def base_rows(n_claims=3):
    """Project P (org o1) with patent p1 and claims c0..c(n-1); project P also exists in org o2
    with patent p2 and claim x0; project Q (org o1) owns patent p3 with claim q0."""
    return dict(
        projects=[("P1", "P", "o1", True, T0), ("P2", "P", "o2", True, T0), ("Q1", "Q", "o1", True, T0)],
        patents=[("p1", "US1B1"), ("p2", "US2B1"), ("p3", "US3B1")],
        project_patents=[("m1", "P1", "p1"), ("m1b", "P1", "p1"), ("m2", "P2", "p2"), ("m3", "Q1", "p3")],
        patent_claims=[(f"c{i}", "p1", i + 1, f"claim {i}", True) for i in range(n_claims)] + [("x0", "p2", 1, "x", True), ("q0", "p3", 1, "q", True)],
    )


def scope(**kw):
    return Scope(organization="o1", project="P", standard="S", start=dt.date(2026, 1, 1), end=dt.date(2026, 12, 31), **kw)


def test_other_projects_jobs_count_but_their_standards_do_not(spark, tmp_path):
    rows = base_rows(1)
    rows["jobs"] = [("j1", "c0", "m3", "b", T0), ("j2", "c0", "m1", "b", T0 - dt.timedelta(days=1))]
    rows["job_results"] = [("j1", "S", "0.9", None, None, None), ("j2", "T", "0.9", None, None, None)]
    rows["claim_labels"] = [("c0", "S", 1)]
    t = tables(spark, tmp_path, **rows)
    m = evaluate(t, scope()).metrics.first()
    assert m["tp"] == 1
    assert [r["standard"] for r in project_standards(t, "o1", "P").collect()] == ["T"]


def test_job_stats_count_claims_not_jobs(spark, tmp_path):
    rows = base_rows(2)
    rows["jobs"] = [(f"j{i}", "c0", "m1", "b", T0) for i in range(3)]
    rows["job_results"] = [(f"j{i}", "S", "0.1", None, None, None) for i in range(3)]
    t = tables(spark, tmp_path, **rows)
    stats = evaluate(t, scope()).job_stats.first()
    assert (stats["total_jobs"], stats["unique_patents"]) == (1, 1)


def test_sampling_happens_before_job_filters(spark, tmp_path):
    rows = base_rows(5)
    rows["claim_labels"] = [(f"c{i}", "S", i % 2) for i in range(5)]
    rows["jobs"] = [("j0", "c0", "m1", "b", T0), ("j1", "c1", "m1", "b", T0)]
    rows["job_results"] = [("j0", "S", "0.9", None, None, None), ("j1", "S", "0.9", None, None, None)]
    t = tables(spark, tmp_path, **rows)
    assert evaluate(t, scope(limit=5)).scored.count() == 2
    assert evaluate(t, scope(limit=1)).scored.count() <= 1


def test_balancing_after_selection(spark, tmp_path):
    rows = base_rows(7)
    rows["claim_labels"] = [(f"c{i}", "S", 1 if i < 5 else 0) for i in range(7)]
    rows["jobs"] = [(f"j{i}", f"c{i}", "m1", "b", T0) for i in range(7)]
    rows["job_results"] = [(f"j{i}", "S", "0.9", None, None, None) for i in range(7)]
    t = tables(spark, tmp_path, **rows)
    per = {r["label"]: r["count"] for r in evaluate(t, scope(balance=True)).scored.groupBy("label").count().collect()}
    assert per == {1: 2, 0: 2}
    rows["claim_labels"] = [(f"c{i}", "S", 1) for i in range(7)]
    t = tables(spark, tmp_path / "positives_only", **rows)
    assert evaluate(t, scope(balance=True)).metrics.count() == 0


def test_same_name_in_another_organization_is_ignored(spark, tmp_path):
    rows = base_rows(1)
    rows["claim_labels"] = [("c0", "S", 1), ("x0", "S", 1)]
    rows["jobs"] = [("j0", "c0", "m1", "b", T0), ("jx", "x0", "m2", "b", T0)]
    rows["job_results"] = [("j0", "S", "0.9", None, None, None), ("jx", "S", "0.9", None, None, None)]
    t = tables(spark, tmp_path, **rows)
    assert [r["claim_id"] for r in evaluate(t, scope()).scored.collect()] == ["c0"]


def test_job_records_keep_their_columns_and_invalid_fields_are_named(spark, tmp_path):
    rows = base_rows(1)
    rows["patents"] = [("p1", None), ("p2", "US2B1"), ("p3", "US3B1")]
    rows["jobs"] = [("j0", "c0", "m1", "b", None)]
    t = tables(spark, tmp_path, **rows)
    records = job_records(t)
    assert records.schema == JOB_RECORD
    assert job_records(t, t.jobs.where("id = 'none'")).schema == JOB_RECORD
    bad = invalid_job_records(records).collect()
    assert [(r["job_uuid"], r["missing"]) for r in bad] == [("j0", ["publication_number", "job_created_at"])]


def test_records_of_a_claim_with_many_jobs_come_from_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(record_operators, "BLOCK_JOBS", 5)
    rows = base_rows(2)
    rows["jobs"] = [(f"j{i}", "c0", "m1", "b", T0) for i in range(40)] + [("k", "c1", "m1", "b", T0), ("lost", None, "m1", "b", T0)]
    rows["job_results"] = [(f"j{i}", "S", "0.9", "why", 0.5, "how") for i in range(40)]
    t = tables(spark, tmp_path, **rows)
    # Small tables would otherwise be joined and read in one task whatever the plan.
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in plain}
    try:
        for k, v in plain.items():
            spark.conf.set(k, v)
        found = job_records(t).select("job_uuid", "claim_text", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r["job_uuid"], r["claim_text"]) for r in found) == sorted([(f"j{i}", "claim 0") for i in range(40)] + [("k", "claim 1")])
    assert len({r["task"] for r in found if r["claim_text"] == "claim 0"}) > 1


@pytest.mark.parametrize("offset,expected", [(0, "c0"), (1, "c1"), (2, "c0"), (5, "c0")])
def test_paging_wraps_past_the_end(spark, tmp_path, offset, expected):
    rows = base_rows(2)
    rows["claim_labels"] = [("c0", "S", 1), ("c1", "S", 1)]
    rows["jobs"] = [("j0", "c0", "m1", "b", T0), ("j1", "c1", "m1", "b", T0)]
    rows["job_results"] = [("j0", "S", "0.9", "why", 0.5, "how"), ("j1", "S", "0.8", "", None, None)]
    t = tables(spark, tmp_path, **rows)
    tagged = tag_outcomes(scored_claims(t.jobs, t.job_results, t.claim_labels, "S"))
    page = inspect_outcome(tagged, t, "S", "TP", offset, 1).collect()
    assert [r["claim_id"] for r in page] == [expected]
    assert page[0]["n_in_outcome"] == 2
    assert page[0]["claim_text"] == f"claim {expected[1]}"
    assert inspect_outcome(tagged, t, "S", "FP", 0, 1).count() == 0


def test_evaluation_records_are_one_per_scored_claim(spark, tmp_path):
    rows = base_rows(2)
    rows["claim_labels"] = [("c0", "S", 1), ("c1", "S", 0)]
    rows["jobs"] = [("j0", "c0", "m1", "b", T0), ("j1", "c1", "m1", "b", None)]
    # The chosen result of j0 is stored twice.
    rows["job_results"] = [("j0", "S", "0.9", "r", None, None), ("j0", "S", "0.9", "r", None, None), ("j1", "S", "0.1", None, None, None)]
    t = tables(spark, tmp_path, **rows)
    ev = evaluate(t, scope())
    records = ev.records.collect()
    assert sorted(r["claim_uuid"] for r in records) == ["c0"]
    assert [(f.name, f.dataType) for f in ev.records.schema] == [(f.name, f.dataType) for f in JOB_RECORD]
    assert ev.invalid_records.count() == 0
