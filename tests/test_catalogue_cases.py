"""Reports on how source tables hang together, with expected rows worked out by hand."""

import datetime as dt

import pytest
from claimbench.plans.measurement import metrics_by_batch
from claimbench.schemas import SOURCE_SCHEMAS

T0 = dt.datetime(2026, 3, 1)

# Made up: project A holds patent p1 twice, project B holds p2. Claim 1 of p1 was loaded as a1 and a2.
ROWS = dict(
    projects=[("A", "First", "o", True, T0), ("B", "Second", "o", True, T0)],
    patents=[("p1", "US1B1"), ("p2", "US2B1")],
    project_patents=[("m1", "A", "p1"), ("m2", "A", "p1"), ("m3", "B", "p2")],
    patent_claims=[("a1", "p1", 1, "a device", True), ("a2", "p1", 1, "the device", True), ("a3", "p1", 2, "a method", False), ("b1", "p2", 1, "a system", True)],
    jobs=[
        ("j1", "a1", "m1", "x", T0),
        ("j2", "a1", "m2", "y", T0 + dt.timedelta(days=1)),
        ("j3", "a1", "m3", "x", T0 - dt.timedelta(days=1)),
        ("j4", "a3", None, "x", T0),
        ("j5", "b1", "m3", "y", T0),
    ],
    job_results=[(j, "S", score, None, None, None) for j, score in [("j1", "0.9"), ("j2", "0.1"), ("j3", "0.2"), ("j4", "0.8"), ("j5", "0.3")]],
    claim_labels=[("a1", "S", 1), ("a3", "S", 0), ("b1", "S", 0)],
)


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("source"))
    for name, schema in SOURCE_SCHEMAS.items():
        spark.createDataFrame(ROWS.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_each_batch_is_measured_on_its_own_latest_jobs(spark, source_dir):
    # Batch x: a1 by its later job j1 (true positive), a3 (false positive). Batch y: a1 by j2 (false negative), b1 (true negative).
    found = metrics_by_batch(spark, source_dir).collect()
    assert {r["batch_id"]: (r["tp"], r["fp"], r["fn"], r["tn"]) for r in found} == {"x": (1, 1, 0, 0), "y": (0, 0, 1, 1)}
