"""Project evaluation: how well did the scorer do on one project's claims for one standard?

The job walks labels and jobs in a fixed order, because reordering changes the answer:

1. ground truth of the standard on the project's claims, one label per claim (positive
   wins); with a limit, a seeded sample of them;
2. any project's jobs on those claims, created in the period, in the batch if one is
   given, on independent / first claims if asked, having a result for the standard;
3. each claim's latest such job; with a limit, the first claims in claim id order;
4. labels of the claims that kept a job; with balancing, the larger class downsampled;
5. score text parsed, thresholded, and counted into the nine figures.

The evaluation also returns the typed job records of the scored claims, the records that
lack a required field, label coverage and the job statistics for the same filters. All of
them are lazy DataFrames: nothing is computed until a caller asks for a result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbench.operators.catalogue import approx_job_stats, project_job_stats
from claimbench.operators.filters import filter_batch, filter_claim_kind, filter_created
from claimbench.operators.joins import benchmark_memberships, project_claims
from claimbench.operators.labels import merged_labels, project_labels
from claimbench.operators import inspection
from claimbench.operators.metrics import classification_metrics, confusion_counts, confusion_table, evaluation_table, label_coverage, metrics_from_counts, prediction_name
from claimbench.operators.records import invalid_job_records
from claimbench.operators.sampling import balance_classes, sample_labels
from claimbench.operators.scoring import add_prediction
from claimbench.operators.selection import latest_per_key, limit_claims, result_candidates
from claimbench.plans.defaults import SCOPE_CTES_SQL, Scope, default_scope
from claimbench.plans.measurement import METRICS_SELECT_SQL, score_sql, utc_month
from claimbench.schemas import JOB_RECORD
from claimbench.session import output_dir, stored
from claimbench.sources.tables import Tables, load_tables


@dataclass
class ProjectEvaluation:
    scope: Scope
    labels: DataFrame  # claim_id, label: the (sampled) ground truth of the project
    selected: DataFrame  # latest job per claim: claim_id, job_id, created_at, batch_id, essentiality_likelihood
    scored: DataFrame  # selected claims with label, score and prediction
    metrics: DataFrame  # the nine figures; no row when nothing was scored
    coverage: DataFrame  # n_rows, n_claims, n_labelled, n_positive, n_negative
    records: DataFrame  # typed job records of the scored claims
    invalid_records: DataFrame  # selected jobs whose record lacks a required field
    job_stats: DataFrame  # total_jobs, unique_patents for the same filters


def evaluate(t: Tables, scope: Scope, folder: str | None = None) -> ProjectEvaluation:
    """All outputs of an evaluation. With the new folder ``folder``, each claim's latest job is chosen
    right away and written there, without texts, and all outputs start from it; else nothing is computed yet."""
    s = scope
    labels = project_labels(t, s.organization, s.project, s.standard)
    if s.limit > 0:
        labels = sample_labels(labels, s.limit, s.seed)

    claims = filter_claim_kind(project_claims(t, s.organization, s.project, with_text=True), s.independent_only, s.first_claim_only)
    # The two claim restrictions are intersected on the small side first, so jobs meet one
    # semi-join on claim id, followed by a shuffle on job id: adaptive execution may then
    # split a hot claim's partition.
    eligible = labels.select("claim_id").join(claims.select("claim_id"), "claim_id", "left_semi")
    jobs = filter_batch(filter_created(t.jobs, s.start, s.end), s.batch_id).join(eligible, "claim_id", "left_semi")
    selected = latest_per_key(result_candidates(jobs, t.job_results, s.standard), ["claim_id"])
    selected = selected.select("claim_id", "job_id", "created_at", "batch_id", "essentiality_likelihood")
    if folder:
        selected = stored(selected, folder)
    selected = limit_claims(selected, s.limit)

    # Labels of claims that kept a job; the inner join below applies that restriction, so it
    # is only spelled out when balancing needs the class sizes after selection.
    kept = labels
    if s.balance:
        kept = balance_classes(labels.join(selected.select("claim_id"), "claim_id", "left_semi"), s.seed)
    scored = add_prediction(selected.join(kept, "claim_id", "inner"), s.threshold)
    metrics = classification_metrics(scored)
    coverage = label_coverage(selected, kept)

    # One typed record per scored claim: the claim, its patent and the chosen result row,
    # joined back only for the scored claims.
    detailed = inspection.with_details(scored.select("claim_id", "job_id", "created_at", "essentiality_likelihood"), t, s.standard)
    records = detailed.select(
        F.col("job_id").alias("job_uuid"),
        F.col("claim_id").alias("claim_uuid"),
        "publication_number",
        F.col("created_at").alias("job_created_at"),
        "claim_number",
        "claim_text",
        "is_independent",
        F.lit(s.standard).alias("standard"),
        "essentiality_likelihood",
        "essentiality_reasoning",
        "implementation_likelihood",
        "implementation_reasoning",
    )
    records = records.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in JOB_RECORD.fields])
    stats = scope_job_stats(t, s)
    required = selected.join(inspection.claim_details(t).drop("claim_text"), "claim_id", "left").select(
        F.col("job_id").alias("job_uuid"), F.col("claim_id").alias("claim_uuid"), "publication_number", F.col("created_at").alias("job_created_at"), "claim_number"
    )
    return ProjectEvaluation(s, labels, selected, scored, metrics, coverage, records, invalid_job_records(required), stats)


def scope_job_stats(t: Tables, s: Scope) -> DataFrame:
    """Claims and patents covered by the jobs that pass the filters of ``s``; labels play no part."""
    return project_job_stats(
        t, s.organization, s.project, s.start, s.end, limit=s.limit, standard=s.standard, batch_id=s.batch_id,
        independent_only=s.independent_only, first_claim_only=s.first_claim_only,
    )


def evaluate_all(
    t: Tables,
    organization: str,
    start,
    end,
    independent_only: bool = True,
    first_claim_only: bool = False,
    threshold: float = 0.7,
    by_month: bool = False,
) -> DataFrame:
    """The project evaluation for every usable benchmark name of an organization and every
    standard among that name's own results, in one job.

    The latest job is chosen once per (claim, standard), since no candidate filter depends
    on the project, and each (project name, standard) pair then takes the claims it labels.
    Same-named projects are evaluated as one.
    """
    members = benchmark_memberships(t, organization)

    # Standards of each name: results of jobs launched through the name's memberships. Jobs
    # are reduced to distinct (membership, standard) pairs before meeting the memberships,
    # so a membership that launched a third of all jobs is a handful of rows.
    columns = ["job_id", "claim_id", "created_at", "batch_id", "standard", "essentiality_likelihood"]
    finished = t.jobs.select(F.col("id").alias("job_id"), "claim_id", "created_at", "batch_id", F.col("project_patent_id").alias("membership_id")).join(
        t.job_results.where(F.col("standard").isNotNull()).select("job_id", "standard", "essentiality_likelihood"), "job_id"
    )
    # Both uses below read these narrow rows, so jobs and results are joined once.
    folder = output_dir(t.spark, "finished-jobs")
    finished.write.parquet(folder)
    finished = t.spark.read.schema(finished.schema).parquet(folder)
    launched = finished.select("membership_id", "standard").distinct()
    name_standards = launched.join(members.select("membership_id", "project_name"), "membership_id").select("project_name", "standard").distinct()

    # Claims of each name (the patent must exist), after the claim-kind filters.
    claims = filter_claim_kind(t.patent_claims, independent_only, first_claim_only).select(F.col("id").alias("claim_id"), "patent_id")
    claims = claims.join(t.patents.select(F.col("id").alias("patent_id")), "patent_id", "left_semi")
    name_claims = members.select("project_name", "patent_id").distinct().join(claims, "patent_id").select("project_name", "claim_id").distinct()

    labels = merged_labels(t.claim_labels)
    wanted = name_claims.join(labels, "claim_id").join(name_standards, ["project_name", "standard"], "left_semi")

    candidates = filter_created(finished, start, end).select(*columns)
    keys, groups = ["claim_id", "standard"], ["project_name", "standard"]
    if by_month:
        # The month joins the latest-job key, so each month keeps its own latest job.
        candidates = candidates.withColumn("month", utc_month("created_at"))
        keys, groups = [*keys, "month"], [*groups, "month"]
    # Chosen before the restriction to wanted keys, so a hot claim is cut to one row per
    # map task before any shuffle by claim.
    latest = latest_per_key(candidates, keys).select(*keys, "essentiality_likelihood")
    scored = add_prediction(wanted.join(latest, ["claim_id", "standard"]), threshold)
    return classification_metrics(scored, groups)


# --- jobs of (spark, source_dir) -------------------------------------------------------


def evaluate_project(spark: SparkSession, source_dir: str, **choices) -> DataFrame:
    """Metrics of one benchmark project, by default the busiest, against one standard.

    Job records that lack a required field and the job statistics are written next to each
    other, as ``invalid_records`` and ``job_stats``, in a new folder below the working folder.
    """
    t = load_tables(spark, source_dir)
    folder = output_dir(spark, "evaluation")
    return report_evaluation(evaluate(t, default_scope(t, **choices), f"{folder}/chosen_jobs"), folder)


def report_evaluation(evaluation: ProjectEvaluation, folder: str) -> DataFrame:
    """Write an evaluation's invalid records and job statistics below ``folder``; return its metrics."""
    evaluation.invalid_records.write.parquet(f"{folder}/invalid_records")
    evaluation.job_stats.write.parquet(f"{folder}/job_stats")
    return evaluation.metrics


def run_evaluation(spark: SparkSession, source_dir: str, **choices) -> DataFrame:
    """One evaluation with every choice a user has: its figures, job statistics and number of invalid records.

    Writes ``invalid_records``, ``evaluated_claims`` (with texts) and ``confusion_table`` below a
    new folder of the working folder.
    """
    t = load_tables(spark, source_dir)
    return write_evaluation(t, default_scope(t, **choices), output_dir(spark, "evaluation"))


def write_evaluation(t: Tables, scope: Scope, folder: str) -> DataFrame:
    """Write an evaluation's three reports below ``folder`` and return its summary, always one row.

    Jobs are chosen once, and the figures are counted from the claims as written.
    """
    ev = evaluate(t, scope, f"{folder}/chosen_jobs")
    ev.invalid_records.distinct().write.parquet(f"{folder}/invalid_records")
    _evaluation_rows(ev, t, "score").write.parquet(f"{folder}/evaluated_claims")
    written = t.spark.read.parquet(f"{folder}/evaluated_claims")
    counts = confusion_counts(written.select(F.col("expected_essentiality").alias("label"), F.col(f"`{prediction_name(scope.threshold)}`").alias("prediction")))
    confusion_table(counts).write.parquet(f"{folder}/confusion_table")

    invalid = t.spark.read.parquet(f"{folder}/invalid_records").agg(F.count_distinct("job_uuid").alias("invalid_records"))
    figures = metrics_from_counts(counts)
    zero_when_empty = [F.coalesce(c, F.lit(0)).alias(c) if c in ("total_records", "tp", "tn", "fp", "fn") else F.col(c) for c in figures.columns]
    # Each side has one row at most, and the first always has one.
    one_row = ev.job_stats.join(invalid, F.lit(True)).join(figures, F.lit(True), "left")
    return one_row.select("total_jobs", "unique_patents", "invalid_records", *zero_when_empty)


def project_job_stats_report(spark: SparkSession, source_dir: str, **choices) -> DataFrame:
    """Claims and patents that the filtered jobs of one benchmark, by default the busiest, cover."""
    t = load_tables(spark, source_dir)
    return scope_job_stats(t, default_scope(t, **choices))


def approx_job_stats_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch estimates of the same two counts, for previews over very large job tables."""
    t = load_tables(spark, source_dir)
    s = default_scope(t)
    return approx_job_stats(
        t, s.organization, s.project, s.start, s.end, standard=s.standard, batch_id=s.batch_id,
        independent_only=s.independent_only, first_claim_only=s.first_claim_only,
    )


def evaluation_rows(t: Tables, scope: Scope) -> DataFrame:
    """One row per scored claim of a project evaluation: the job record fields, the
    expected label and the prediction, under the names reviewers see. Text fields are
    joined back only for the scored claims."""
    return _evaluation_rows(evaluate(t, scope), t)


def _evaluation_rows(ev: ProjectEvaluation, t: Tables, *more: str) -> DataFrame:
    detailed = inspection.with_details(ev.scored, t, ev.scope.standard)
    rows = detailed.select(
        F.col("job_id").alias("job_uuid"),
        F.col("claim_id").alias("claim_uuid"),
        "publication_number",
        F.col("created_at").alias("job_created_at"),
        "claim_number",
        "claim_text",
        "is_independent",
        "essentiality_likelihood",
        "essentiality_reasoning",
        "implementation_likelihood",
        "implementation_reasoning",
        *more,
        "label",
        "prediction",
    )
    return evaluation_table(rows, ev.scope.threshold)


def evaluation_table_report(spark: SparkSession, source_dir: str, **choices) -> DataFrame:
    """The review table of one benchmark's evaluation, by default the busiest: one row per scored claim."""
    t = load_tables(spark, source_dir)
    return evaluation_rows(t, default_scope(t, **choices))


def metrics_by_project_month(spark: SparkSession, source_dir: str, **choices) -> DataFrame:
    """The nine figures per benchmark, standard and UTC month of job creation, for the
    busiest benchmark's organization: each month is measured on its own latest jobs."""
    t = load_tables(spark, source_dir)
    s = default_scope(t, **choices)
    return evaluate_all(t, s.organization, s.start, s.end, s.independent_only, s.first_claim_only, s.threshold, by_month=True)


def evaluate_all_benchmarks(spark: SparkSession, source_dir: str, **choices) -> DataFrame:
    """Every benchmark of the busiest benchmark's organization against its standards."""
    t = load_tables(spark, source_dir)
    s = default_scope(t, **choices)
    return evaluate_all(t, s.organization, s.start, s.end, s.independent_only, s.first_claim_only, s.threshold)


# --- reference SQL ------------------------------------------------------------------

# Claims of the busiest benchmark's patents (patents must exist, as for job records).
_PROJECT_CLAIM_CTES_SQL = f"""{SCOPE_CTES_SQL},
members AS (
  SELECT pp.id AS membership_id, pp.patent_id FROM project_patents pp JOIN projects p ON p.id = pp.project_id
  WHERE p.name = (SELECT project FROM scope) AND p.organization_id = (SELECT org FROM scope)
),
pclaims AS (SELECT * FROM patent_claims WHERE patent_id IN (SELECT patent_id FROM members))"""

EVALUATE_PROJECT_SQL = f"""WITH {_PROJECT_CLAIM_CTES_SQL},
labels AS (
  SELECT claim_id, max(expected_essentiality) AS label FROM claim_labels
  WHERE standard = (SELECT standard FROM scope) AND expected_essentiality IN (0, 1)
    AND claim_id IN (SELECT id FROM pclaims)
  GROUP BY claim_id
),
eligible AS (SELECT id FROM pclaims WHERE is_independent AND patent_id IN (SELECT id FROM patents)),
cand AS (
  SELECT j.id AS job_id, j.claim_id, j.created_at, r.essentiality_likelihood
  FROM jobs j JOIN job_results r ON r.job_id = j.id
  WHERE r.standard = (SELECT standard FROM scope)
    AND j.created_at >= (SELECT t0 FROM scope) AND j.created_at <= (SELECT t1 FROM scope)
    AND j.claim_id IN (SELECT claim_id FROM labels) AND j.claim_id IN (SELECT id FROM eligible)
),
latest AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY created_at DESC NULLS FIRST, job_id DESC, essentiality_likelihood DESC NULLS LAST) = 1
),
scored AS (
  SELECT lb.label, CASE WHEN coalesce({score_sql("l.essentiality_likelihood")}, 0.0) > 0.7 THEN 1 ELSE 0 END AS prediction
  FROM latest l JOIN labels lb USING (claim_id)
),
counts AS (
  SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM scored
)
SELECT {METRICS_SELECT_SQL} FROM counts WHERE tp + tn + fp + fn > 0"""

PROJECT_JOB_STATS_SQL = f"""WITH {_PROJECT_CLAIM_CTES_SQL},
kept AS (
  SELECT DISTINCT c.id AS claim_id, c.patent_id
  FROM pclaims c JOIN jobs j ON j.claim_id = c.id
  WHERE c.is_independent
    AND j.created_at >= (SELECT t0 FROM scope) AND j.created_at <= (SELECT t1 FROM scope)
    AND EXISTS (SELECT 1 FROM job_results r WHERE r.job_id = j.id AND r.standard = (SELECT standard FROM scope))
)
SELECT count(DISTINCT claim_id) AS total_jobs, count(DISTINCT patent_id) AS unique_patents FROM kept"""

# With no limit and no balancing, the figures are those of the project evaluation.
RUN_EVALUATION_SQL = f"""
WITH figures AS ({EVALUATE_PROJECT_SQL}),
stats AS ({PROJECT_JOB_STATS_SQL}),
invalid AS (
  {EVALUATE_PROJECT_SQL.split("SELECT " + METRICS_SELECT_SQL)[0]}
  SELECT count(DISTINCT l.job_id) AS invalid_records
  FROM latest l JOIN patent_claims c ON c.id = l.claim_id LEFT JOIN patents p ON p.id = c.patent_id
  WHERE c.number_in_patent IS NULL OR p.publication_number IS NULL
)
SELECT total_jobs, unique_patents, invalid_records, coalesce(total_records, 0) AS total_records, precision, recall, f1, accuracy,
       coalesce(tp, 0) AS tp, coalesce(tn, 0) AS tn, coalesce(fp, 0) AS fp, coalesce(fn, 0) AS fn
FROM stats CROSS JOIN invalid LEFT JOIN figures ON true"""


def _all_benchmarks_sql(by_month: bool) -> str:
    """Every benchmark name of the busiest benchmark's organization against its standards,
    optionally per UTC month of job creation (the month joins the latest-job key)."""
    month_col = ", CAST(date_trunc('month', timezone('UTC', j.created_at)) AS DATE) AS month" if by_month else ""
    month_key = ", month" if by_month else ""
    return f"""WITH {SCOPE_CTES_SQL},
names AS (
  SELECT DISTINCT name AS project_name FROM projects
  WHERE organization_id = (SELECT org FROM scope) AND is_benchmark AND name IS NOT NULL AND name <> ''
),
members AS (
  SELECT n.project_name, pp.id AS membership_id, pp.patent_id
  FROM names n JOIN projects p ON p.name = n.project_name AND p.organization_id = (SELECT org FROM scope)
  JOIN project_patents pp ON pp.project_id = p.id
),
name_standards AS (
  SELECT DISTINCT m.project_name, r.standard FROM members m JOIN jobs j ON j.project_patent_id = m.membership_id
  JOIN job_results r ON r.job_id = j.id WHERE r.standard IS NOT NULL
),
name_claims AS (
  SELECT DISTINCT m.project_name, c.id AS claim_id FROM members m JOIN patent_claims c ON c.patent_id = m.patent_id
  WHERE c.is_independent AND c.patent_id IN (SELECT id FROM patents)
),
labels AS (
  SELECT claim_id, standard, max(expected_essentiality) AS label FROM claim_labels
  WHERE standard IS NOT NULL AND expected_essentiality IN (0, 1) GROUP BY claim_id, standard
),
wanted AS (
  SELECT nc.project_name, l.claim_id, l.standard, l.label FROM name_claims nc JOIN labels l USING (claim_id)
  JOIN name_standards ns ON ns.project_name = nc.project_name AND ns.standard = l.standard
),
cand AS (
  SELECT w.project_name, w.standard, w.claim_id, w.label, j.id AS job_id, j.created_at, r.essentiality_likelihood{month_col}
  FROM wanted w JOIN jobs j ON j.claim_id = w.claim_id JOIN job_results r ON r.job_id = j.id AND r.standard = w.standard
  WHERE j.created_at >= (SELECT t0 FROM scope) AND j.created_at <= (SELECT t1 FROM scope)
),
latest AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY project_name, standard, claim_id{month_key}
                             ORDER BY created_at DESC NULLS FIRST, job_id DESC, essentiality_likelihood DESC NULLS LAST) = 1
),
scored AS (
  SELECT project_name, standard{month_key}, label,
         CASE WHEN coalesce({score_sql("essentiality_likelihood")}, 0.0) > 0.7 THEN 1 ELSE 0 END AS prediction
  FROM latest
),
counts AS (
  SELECT project_name, standard{month_key},
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM scored GROUP BY project_name, standard{month_key}
)
SELECT project_name, standard{month_key}, {METRICS_SELECT_SQL} FROM counts"""


EVALUATE_ALL_BENCHMARKS_SQL = _all_benchmarks_sql(by_month=False)
METRICS_BY_PROJECT_MONTH_SQL = _all_benchmarks_sql(by_month=True)

EVALUATION_TABLE_SQL = f"""WITH {_PROJECT_CLAIM_CTES_SQL},
labels AS (
  SELECT claim_id, max(expected_essentiality) AS label FROM claim_labels
  WHERE standard = (SELECT standard FROM scope) AND expected_essentiality IN (0, 1)
    AND claim_id IN (SELECT id FROM pclaims)
  GROUP BY claim_id
),
eligible AS (SELECT id FROM pclaims WHERE is_independent AND patent_id IN (SELECT id FROM patents)),
cand AS (
  SELECT j.id AS job_id, j.claim_id, j.created_at, r.essentiality_likelihood
  FROM jobs j JOIN job_results r ON r.job_id = j.id
  WHERE r.standard = (SELECT standard FROM scope)
    AND j.created_at >= (SELECT t0 FROM scope) AND j.created_at <= (SELECT t1 FROM scope)
    AND j.claim_id IN (SELECT claim_id FROM labels) AND j.claim_id IN (SELECT id FROM eligible)
),
latest AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY created_at DESC NULLS FIRST, job_id DESC, essentiality_likelihood DESC NULLS LAST) = 1
),
chosen AS (
  SELECT l.*, r.essentiality_reasoning, r.implementation_likelihood, r.implementation_reasoning
  FROM latest l LEFT JOIN job_results r
    ON r.job_id = l.job_id AND r.standard = (SELECT standard FROM scope)
   AND r.essentiality_likelihood IS NOT DISTINCT FROM l.essentiality_likelihood
  QUALIFY row_number() OVER (PARTITION BY l.claim_id ORDER BY r.essentiality_reasoning DESC NULLS LAST,
                             r.implementation_likelihood DESC NULLS LAST, r.implementation_reasoning DESC NULLS LAST) = 1
)
SELECT ch.job_id AS job_uuid, ch.claim_id AS claim_uuid, p.publication_number, ch.created_at AS job_created_at,
       c.number_in_patent AS claim_number, c.text AS claim_text, c.is_independent, ch.essentiality_likelihood,
       ch.essentiality_reasoning, ch.implementation_likelihood, ch.implementation_reasoning,
       lb.label AS expected_essentiality,
       CASE WHEN coalesce({score_sql("ch.essentiality_likelihood")}, 0.0) > 0.7 THEN 1 ELSE 0 END AS "is_predicted_ess_above_0.7"
FROM chosen ch JOIN labels lb USING (claim_id)
LEFT JOIN patent_claims c ON c.id = ch.claim_id LEFT JOIN patents p ON p.id = c.patent_id"""
