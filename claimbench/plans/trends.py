"""Trend jobs: the figures as they stood at each month's end, and the dates on which quality changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimbench.operators import history
from claimbench.plans.measurement import METRICS_SELECT_SQL, score_sql
from claimbench.sources.tables import load_tables


def metrics_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """What an evaluation of each standard would have said at the end of every month."""
    t = load_tables(spark, source_dir)
    return history.metrics_as_of(t.jobs, t.job_results, t.claim_labels)


def quality_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods between the dates on which the scorer got better or worse, per standard."""
    t = load_tables(spark, source_dir)
    return history.quality_change_points(t.jobs, t.job_results, t.claim_labels)


# --- reference SQL ------------------------------------------------------------------

# Every month is evaluated anew here, over all jobs created before its end.
METRICS_AS_OF_SQL = f"""
WITH cand AS (
  SELECT j.claim_id, r.standard, j.created_at, j.id AS job_id, r.essentiality_likelihood AS text,
         date_trunc('month', j.created_at AT TIME ZONE 'UTC')::DATE AS created
  FROM jobs j JOIN job_results r ON r.job_id = j.id
  WHERE r.standard IS NOT NULL AND j.created_at IS NOT NULL
),
months AS (
  SELECT unnest(generate_series((SELECT min(created) FROM cand), (SELECT max(created) FROM cand), INTERVAL 1 MONTH))::DATE AS month
),
labels AS (
  SELECT claim_id, standard, max(expected_essentiality) AS label FROM claim_labels
  WHERE standard IS NOT NULL AND expected_essentiality IN (0, 1) GROUP BY claim_id, standard
),
latest AS (
  SELECT m.month, c.* FROM months m JOIN cand c ON c.created <= m.month
  QUALIFY row_number() OVER (PARTITION BY m.month, c.claim_id, c.standard ORDER BY created_at DESC, job_id DESC, text DESC NULLS LAST) = 1
),
scored AS (
  SELECT standard, month, label, CASE WHEN coalesce({score_sql("text")}, 0.0) > 0.7 THEN 1 ELSE 0 END AS prediction
  FROM latest JOIN labels USING (claim_id, standard)
),
counts AS (
  SELECT standard, month,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM scored GROUP BY standard, month
)
SELECT standard, month, {METRICS_SELECT_SQL} FROM counts"""
