"""Coverage jobs: why claims drop out of evaluations, and which patents are found essential."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimbench.operators import coverage
from claimbench.plans.defaults import SCOPE_CTES_SQL, default_scope
from claimbench.plans.measurement import score_sql
from claimbench.sources.tables import load_tables
from claimbench.streaming.latest_scores import LATEST_SCORES_SQL


def evaluation_funnel(spark: SparkSession, source_dir: str, **choices) -> DataFrame:
    """Labelled claims left after each evaluation filter, for every benchmark and standard."""
    t = load_tables(spark, source_dir)
    s = default_scope(t, **choices)
    return coverage.evaluation_funnel(t, s.organization, s.start, s.end, s.independent_only, s.first_claim_only)


def patent_essentiality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per project and standard, the patents with scored claims: found essential, and expected to be."""
    return coverage.patent_essentiality(load_tables(spark, source_dir))


# --- reference SQL ------------------------------------------------------------------

EVALUATION_FUNNEL_SQL = f"""WITH {SCOPE_CTES_SQL},
names AS (
  SELECT DISTINCT name FROM projects
  WHERE organization_id = (SELECT org FROM scope) AND is_benchmark AND name IS NOT NULL AND name <> ''
),
claims AS (
  SELECT p.name AS project_name, c.id AS claim_id, bool_or(coalesce(c.is_independent, false)) AS eligible
  FROM projects p JOIN project_patents pp ON pp.project_id = p.id JOIN patent_claims c ON c.patent_id = pp.patent_id
  WHERE p.organization_id = (SELECT org FROM scope) AND p.name IN (SELECT name FROM names)
    AND c.patent_id IN (SELECT id FROM patents)
  GROUP BY p.name, c.id
),
labels AS (
  SELECT DISTINCT claim_id, standard FROM claim_labels WHERE standard IS NOT NULL AND expected_essentiality IN (0, 1)
),
finished AS (
  SELECT j.claim_id, r.standard,
         coalesce(bool_or(j.created_at BETWEEN (SELECT t0 FROM scope) AND (SELECT t1 FROM scope)), false) AS in_period
  FROM jobs j JOIN job_results r ON r.job_id = j.id GROUP BY j.claim_id, r.standard
)
SELECT project_name, l.standard, count(*) AS labelled,
       count(*) FILTER (WHERE c.claim_id IN (SELECT claim_id FROM jobs WHERE claim_id IS NOT NULL)) AS with_job,
       count(f.claim_id) AS finished, count(*) FILTER (WHERE f.in_period) AS in_period,
       count(*) FILTER (WHERE f.in_period AND c.eligible) AS evaluated
FROM claims c JOIN labels l USING (claim_id)
LEFT JOIN finished f ON f.claim_id = l.claim_id AND f.standard = l.standard
GROUP BY project_name, l.standard"""

PATENT_ESSENTIALITY_SQL = f"""
WITH latest AS ({LATEST_SCORES_SQL}),
scores AS (SELECT claim_id, standard, {score_sql("essentiality_likelihood")} AS score FROM latest),
labels AS (
  SELECT c.patent_id, l.standard, max(l.expected_essentiality) AS expected
  FROM claim_labels l JOIN patent_claims c ON c.id = l.claim_id
  WHERE l.expected_essentiality IN (0, 1) GROUP BY c.patent_id, l.standard
),
scored AS (
  SELECT c.patent_id, s.standard, count(*) AS n_scored,
         count(*) FILTER (WHERE coalesce(s.score, 0.0) > 0.7) AS n_essential, max(s.score) AS max_score
  FROM scores s JOIN patent_claims c ON c.id = s.claim_id GROUP BY c.patent_id, s.standard
)
SELECT m.project_id, s.standard, m.patent_id, (SELECT max(publication_number) FROM patents p WHERE p.id = m.patent_id) AS publication_number,
       (SELECT count(*) FROM patent_claims c WHERE c.patent_id = m.patent_id) AS n_claims, n_scored, n_essential, max_score, expected
FROM (SELECT DISTINCT project_id, patent_id FROM project_patents WHERE project_id IS NOT NULL) m
JOIN scored s ON s.patent_id = m.patent_id LEFT JOIN labels l ON l.patent_id = m.patent_id AND l.standard = s.standard"""
