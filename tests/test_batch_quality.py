"""Reliability of batches without labels, against plain expectation maximisation on made-up votes."""

import numpy as np
import pytest

from claimbench.operators import batch_quality
from test_cases import T0

JOB = "id string, claim_id string, project_patent_id string, batch_id string, created_at timestamp"
RESULT = "job_id string, standard string, essentiality_likelihood string"


def plain_estimates(votes):
    """``votes``: claims by batches, with nan where a batch did not vote."""
    seen = ~np.isnan(votes)
    yes, no = np.where(seen, votes, 0), np.where(seen, 1 - votes, 0)
    t, before = yes.sum(axis=1) / seen.sum(axis=1), 0
    while True:
        prevalence = t.mean()
        sensitivity = (t @ yes + 1) / (t @ seen + 2)
        specificity = ((1 - t) @ no + 1) / ((1 - t) @ seen + 2)
        now = np.array([*sensitivity, *specificity, prevalence])
        if np.abs(now - before).max() < 1e-9:
            return sensitivity, specificity, prevalence
        before = now
        odds = np.log(prevalence / (1 - prevalence)) + yes @ np.log(sensitivity / (1 - specificity)) + no @ np.log((1 - sensitivity) / specificity)
        t = 1 / (1 + np.exp(-odds))


def test_estimates_match_plain_rounds(spark, tmp_path):
    rng = np.random.default_rng(11)
    truth = rng.random(500) < 0.3
    right = np.array([0.95, 0.9, 0.8, 0.65])
    votes = np.where(rng.random((500, 4)) < right, truth[:, None], ~truth[:, None]).astype(float)
    votes[rng.random((500, 4)) < 0.3] = np.nan
    jobs = [(f"{c}-{b}", f"c{c}", None, f"b{b}", T0) for c in range(500) for b in range(4) if not np.isnan(votes[c, b])]
    results = [(job, "S", "0.9" if votes[tuple(map(int, job.split("-")))] else "0.2") for job, *_ in jobs]
    # Neither a job without a batch or claim votes, nor a batch that alone scored a claim.
    jobs += [("x", "c0", None, None, T0), ("y", None, None, "b0", T0), ("z", "alone", None, "b9", T0)]
    results += [("x", "S", "1"), ("y", "S", "1"), ("z", "S", "1"), ("0-0", None, "1")]
    found = batch_quality.batch_reliability(spark.createDataFrame(jobs, JOB), spark.createDataFrame(results, RESULT), str(tmp_path / "out")).orderBy("batch_id").collect()
    counted = votes[(~np.isnan(votes)).sum(axis=1) > 1]
    sensitivity, specificity, prevalence = plain_estimates(counted)
    assert [r["n_claims"] for r in found] == (~np.isnan(counted)).sum(axis=0).tolist()
    assert [r["sensitivity"] for r in found] == pytest.approx(sensitivity, abs=1e-4)
    assert [r["specificity"] for r in found] == pytest.approx(specificity, abs=1e-4)
    assert {round(r["prevalence"], 3) for r in found} == {round(prevalence, 3)}


def test_no_votes(spark, tmp_path):
    found = batch_quality.batch_reliability(spark.createDataFrame([], JOB), spark.createDataFrame([], RESULT), str(tmp_path / "out"))
    assert found.collect() == []
