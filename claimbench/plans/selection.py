"""Selection jobs: which jobs, results, claims and labels an evaluation works on.

Each job reads the source tables below ``source_dir`` and uses the data-derived defaults
of ``plans.defaults`` for its parameters (the busiest benchmark project, the busiest
standard, the default period). The operators they call take every parameter explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimbench.operators import filters, joins, labels, sampling, selection
from claimbench.plans.defaults import BUSIEST_BATCHES_SQL, DEFAULT_SEED, SCOPE_CTES_SQL, busiest_batches, default_scope, busiest_standard
from claimbench.session import output_dir, stored
from claimbench.sources.tables import load_tables

DEFAULT_LIMIT = 100
DEFAULT_SAMPLE = 100


def latest_job_per_claim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each claim's latest finished job for the busiest standard."""
    t = load_tables(spark, source_dir)
    return selection.latest_job_per_claim(t.jobs, t.job_results, busiest_standard(t))


def labelled_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jobs whose claim is labelled for the busiest standard."""
    t = load_tables(spark, source_dir)
    return labels.labelled_jobs(t.jobs, t.claim_labels, busiest_standard(t))


def _labels_with_jobs(t, standard: str) -> DataFrame:
    merged = labels.claim_label_set(t.claim_labels, standard)
    scored_claims = selection.result_candidates(t.jobs, t.job_results, standard).select("claim_id").distinct()
    return merged.join(scored_claims, "claim_id", "left_semi")


def labels_with_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled claims of the busiest standard that have a finished job for it."""
    t = load_tables(spark, source_dir)
    return _labels_with_jobs(t, busiest_standard(t))


def attach_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each labelled claim's latest finished job with its merged label."""
    t = load_tables(spark, source_dir)
    s = busiest_standard(t)
    latest = selection.latest_job_per_claim(t.jobs, t.job_results, s)
    return latest.join(labels.claim_label_set(t.claim_labels, s), "claim_id").select(
        "claim_id", "job_id", "essentiality_likelihood", "label"
    )


def limit_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 100 claims, in claim id order, of the latest finished jobs."""
    t = load_tables(spark, source_dir)
    latest = selection.latest_job_per_claim(t.jobs, t.job_results, busiest_standard(t))
    # The limit counts rows before it numbers them.
    return selection.limit_claims(stored(latest, output_dir(spark, "latest-jobs")), DEFAULT_LIMIT)


def sample_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """A seeded uniform sample of 100 labelled claims of the busiest standard."""
    t = load_tables(spark, source_dir)
    population = labels.claim_label_set(t.claim_labels, busiest_standard(t))
    return sampling.sample_labels(population, DEFAULT_SAMPLE, DEFAULT_SEED)


def balance_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled claims with finished jobs, the larger class downsampled to the smaller."""
    t = load_tables(spark, source_dir)
    return sampling.balance_classes(_labels_with_jobs(t, busiest_standard(t)), DEFAULT_SEED)


def jobs_in_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jobs created in the default period (a plain end date is its midnight)."""
    t = load_tables(spark, source_dir)
    s = default_scope(t)
    return filters.filter_created(t.jobs, s.start, s.end).select("id", "claim_id", "project_patent_id", "batch_id", "created_at")


def batch_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jobs of the busiest batch."""
    t = load_tables(spark, source_dir)
    return filters.filter_batch(t.jobs, busiest_batches(t, 1)[0]).select("id", "claim_id", "project_patent_id", "batch_id", "created_at")


def standard_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Result rows of the busiest standard."""
    t = load_tables(spark, source_dir)
    return filters.filter_standard(t.job_results, busiest_standard(t)).select(
        "job_id", "standard", "essentiality_likelihood", "implementation_likelihood"
    )


def independent_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims marked independent."""
    t = load_tables(spark, source_dir)
    return filters.filter_independent(t.patent_claims).select("id", "patent_id", "number_in_patent")


def first_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims numbered 1 in their patent."""
    t = load_tables(spark, source_dir)
    return filters.filter_first_claim(t.patent_claims).select("id", "patent_id", "is_independent")


def project_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims of the busiest benchmark project's patents."""
    t = load_tables(spark, source_dir)
    s = default_scope(t)
    return joins.project_claims(t, s.organization, s.project)


def claim_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every job on the busiest benchmark's claims, whichever project launched it."""
    t = load_tables(spark, source_dir)
    s = default_scope(t)
    return joins.claim_jobs(t, s.organization, s.project)


def jobs_with_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """All jobs with their result rows, unfinished jobs kept."""
    t = load_tables(spark, source_dir)
    return joins.jobs_with_results(t.jobs, t.job_results)


def completed_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jobs that have produced a result, once per result row."""
    t = load_tables(spark, source_dir)
    return joins.completed_jobs(t.jobs, t.job_results)


def project_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results of jobs the busiest benchmark launched through its memberships."""
    t = load_tables(spark, source_dir)
    s = default_scope(t)
    return joins.project_results(t, s.organization, s.project)


def project_standards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct standards among the busiest benchmark's own results."""
    t = load_tables(spark, source_dir)
    s = default_scope(t)
    return joins.project_standards(t, s.organization, s.project)


def pending_newer_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims whose newest job is unfinished while an older one (if any) is used."""
    t = load_tables(spark, source_dir)
    return selection.pending_newer_jobs(t.jobs, t.job_results)


def rescoring_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 most re-scored claims."""
    t = load_tables(spark, source_dir)
    return selection.rescoring_volume(t.jobs, 100)


# --- reference SQL ------------------------------------------------------------------

LATEST_JOB_PER_CLAIM_SQL = f"""WITH {SCOPE_CTES_SQL}
SELECT j.claim_id, j.id AS job_id, j.created_at, j.batch_id, r.essentiality_likelihood
FROM jobs j JOIN job_results r ON r.job_id = j.id
WHERE r.standard = (SELECT standard FROM scope)
QUALIFY row_number() OVER (PARTITION BY j.claim_id ORDER BY j.created_at DESC NULLS FIRST, j.id DESC, r.essentiality_likelihood DESC NULLS LAST) = 1"""

LABELLED_JOBS_SQL = f"""WITH {SCOPE_CTES_SQL}
SELECT id, claim_id, batch_id, created_at FROM jobs
WHERE claim_id IN (SELECT claim_id FROM claim_labels WHERE standard = (SELECT standard FROM scope) AND expected_essentiality IN (0, 1))"""

LABELS_WITH_JOBS_SQL = f"""WITH {SCOPE_CTES_SQL}
SELECT claim_id, max(expected_essentiality) AS label FROM claim_labels
WHERE standard = (SELECT standard FROM scope) AND expected_essentiality IN (0, 1)
  AND claim_id IN (SELECT j.claim_id FROM jobs j JOIN job_results r ON r.job_id = j.id WHERE r.standard = (SELECT standard FROM scope))
GROUP BY claim_id"""

ATTACH_LABELS_SQL = f"""WITH latest AS ({LATEST_JOB_PER_CLAIM_SQL}),
{SCOPE_CTES_SQL},
labels AS (
  SELECT claim_id, max(expected_essentiality) AS label FROM claim_labels
  WHERE standard = (SELECT standard FROM scope) AND expected_essentiality IN (0, 1) GROUP BY claim_id
)
SELECT l.claim_id, l.job_id, l.essentiality_likelihood, lb.label FROM latest l JOIN labels lb USING (claim_id)"""

LIMIT_CLAIMS_SQL = f"""SELECT * FROM ({LATEST_JOB_PER_CLAIM_SQL}) ORDER BY claim_id LIMIT {DEFAULT_LIMIT}"""

JOBS_IN_PERIOD_SQL = f"""WITH {SCOPE_CTES_SQL}
SELECT id, claim_id, project_patent_id, batch_id, created_at FROM jobs
WHERE created_at >= (SELECT t0 FROM scope) AND created_at <= (SELECT t1 FROM scope)"""

BATCH_JOBS_SQL = f"""WITH batches AS ({BUSIEST_BATCHES_SQL})
SELECT id, claim_id, project_patent_id, batch_id, created_at FROM jobs
WHERE batch_id = (SELECT batch_id FROM batches WHERE batch_rank = 1)"""

STANDARD_RESULTS_SQL = f"""WITH {SCOPE_CTES_SQL}
SELECT job_id, standard, essentiality_likelihood, implementation_likelihood FROM job_results
WHERE standard = (SELECT standard FROM scope)"""

INDEPENDENT_CLAIMS_SQL = "SELECT id, patent_id, number_in_patent FROM patent_claims WHERE is_independent"

FIRST_CLAIMS_SQL = "SELECT id, patent_id, is_independent FROM patent_claims WHERE number_in_patent = 1"

# Patent ids that are members of the busiest benchmark (by name within its organization).
_MEMBER_PATENTS_SQL = """SELECT pp.patent_id FROM project_patents pp JOIN projects p ON p.id = pp.project_id
  WHERE p.name = (SELECT project FROM scope) AND p.organization_id = (SELECT org FROM scope)"""

PROJECT_CLAIMS_SQL = f"""WITH {SCOPE_CTES_SQL}
SELECT c.id AS claim_id, c.patent_id, pat.publication_number, c.number_in_patent, c.is_independent
FROM patent_claims c JOIN patents pat ON pat.id = c.patent_id
WHERE c.patent_id IN ({_MEMBER_PATENTS_SQL})"""

CLAIM_JOBS_SQL = f"""WITH claims AS ({PROJECT_CLAIMS_SQL})
SELECT id AS job_id, claim_id, project_patent_id, batch_id, created_at FROM jobs WHERE claim_id IN (SELECT claim_id FROM claims)"""

JOBS_WITH_RESULTS_SQL = """
SELECT j.id AS job_id, j.claim_id, j.batch_id, j.created_at, r.standard, r.essentiality_likelihood, r.implementation_likelihood
FROM jobs j LEFT JOIN job_results r ON r.job_id = j.id"""

COMPLETED_JOBS_SQL = """
SELECT j.id AS job_id, j.claim_id, j.batch_id, j.created_at, r.standard, r.essentiality_likelihood, r.implementation_likelihood
FROM jobs j JOIN job_results r ON r.job_id = j.id"""

# Membership ids of the busiest benchmark.
_MEMBERSHIP_IDS_SQL = """SELECT pp.id FROM project_patents pp JOIN projects p ON p.id = pp.project_id
  WHERE p.name = (SELECT project FROM scope) AND p.organization_id = (SELECT org FROM scope)"""

PROJECT_RESULTS_SQL = f"""WITH {SCOPE_CTES_SQL}
SELECT j.id AS job_id, j.claim_id, j.created_at, r.standard, r.essentiality_likelihood
FROM jobs j JOIN job_results r ON r.job_id = j.id
WHERE j.project_patent_id IN ({_MEMBERSHIP_IDS_SQL})"""

PROJECT_STANDARDS_SQL = f"""SELECT DISTINCT standard FROM ({PROJECT_RESULTS_SQL})"""

PENDING_NEWER_JOBS_SQL = """
WITH flagged AS (
  SELECT j.id, j.claim_id, j.created_at, j.id IN (SELECT job_id FROM job_results WHERE job_id IS NOT NULL) AS finished FROM jobs j
),
newest AS (
  SELECT * FROM flagged QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY created_at DESC NULLS FIRST, id DESC) = 1
),
used AS (
  SELECT * FROM flagged WHERE finished QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY created_at DESC NULLS FIRST, id DESC) = 1
)
SELECT n.claim_id, n.id AS newest_job_id, n.created_at AS newest_created_at, u.id AS used_job_id, u.created_at AS used_created_at
FROM newest n LEFT JOIN used u ON u.claim_id IS NOT DISTINCT FROM n.claim_id WHERE NOT n.finished"""

RESCORING_VOLUME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, claim_id) AS INTEGER) AS rank, claim_id, count(*) AS n_jobs,
       count(DISTINCT batch_id) AS n_batches, min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM jobs GROUP BY claim_id ORDER BY rank LIMIT 100"""
