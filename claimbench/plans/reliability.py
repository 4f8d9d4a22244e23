"""Reliability jobs: repeatability of scores, confidence intervals, and what wrong predictions have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimbench.operators import batch_quality, combined_score, phrases, reliability
from claimbench.operators.scoring import scored_claims
from claimbench.plans.measurement import score_sql
from claimbench.session import output_dir
from claimbench.sources.tables import load_tables


def score_stability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per standard, how far scores and predictions of the same claim differ when it is scored again."""
    t = load_tables(spark, source_dir)
    return reliability.score_stability(t.jobs, t.job_results)


def metric_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """95 percent confidence intervals of each standard's precision, recall, F1 and accuracy."""
    t = load_tables(spark, source_dir)
    return reliability.metric_intervals(scored_claims(t.jobs, t.job_results, t.claim_labels), t.patent_claims)


def error_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phrases typical of the reasoning behind false positives and false negatives, per standard."""
    t = load_tables(spark, source_dir)
    return phrases.error_phrases(scored_claims(t.jobs, t.job_results, t.claim_labels), t.job_results, output_dir(spark, "phrases"))


def combined_score_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether essentiality and implementation likelihood together predict better than the 0.7 cut-off."""
    t = load_tables(spark, source_dir)
    return combined_score.combined_score_model(scored_claims(t.jobs, t.job_results, t.claim_labels), t.job_results, output_dir(spark, "combined-score"))


def batch_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    """How reliable each scoring batch is, estimated without labels from how batches agree."""
    t = load_tables(spark, source_dir)
    return batch_quality.batch_reliability(t.jobs, t.job_results, output_dir(spark, "batch-reliability"))


# --- reference SQL ------------------------------------------------------------------

# Differing predictions are counted here over actual pairs of scorings.
SCORE_STABILITY_SQL = f"""
WITH texts AS (
  SELECT j.id AS job_id, j.claim_id, r.standard, max(r.essentiality_likelihood) AS text
  FROM jobs j JOIN job_results r ON r.job_id = j.id
  WHERE j.claim_id IS NOT NULL AND r.standard IS NOT NULL GROUP BY ALL
),
scorings AS (
  SELECT job_id, claim_id, standard, {score_sql("text")} AS score,
         CASE WHEN coalesce({score_sql("text")}, 0.0) > 0.7 THEN 1 ELSE 0 END AS prediction
  FROM texts
),
pairs AS (
  SELECT a.claim_id, a.standard, avg(CASE WHEN a.prediction <> b.prediction THEN 1.0 ELSE 0.0 END) AS differing
  FROM scorings a JOIN scorings b ON a.claim_id = b.claim_id AND a.standard = b.standard AND a.job_id < b.job_id
  GROUP BY a.claim_id, a.standard
),
claims AS (
  SELECT claim_id, standard, count(*) AS n, min(prediction) <> max(prediction) AS mixed,
         stddev_samp(score) FILTER (WHERE score BETWEEN 0 AND 1) AS deviation
  FROM scorings GROUP BY claim_id, standard
)
SELECT standard, count(*) AS n_claims, sum(n)::BIGINT AS n_scorings, count(*) FILTER (WHERE mixed) AS n_mixed,
       avg(differing) AS disagreement, avg(deviation) AS mean_deviation
FROM claims JOIN pairs USING (claim_id, standard) GROUP BY standard"""
