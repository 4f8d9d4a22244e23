"""Measurement jobs: parsing, predictions and classification figures.

The scored set of a standard is one row per claim with a merged 0/1 label and a finished
job for the standard, measured on its latest such job. Reports by batch or by month
choose the latest job within each batch or month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbench.functions.scores import NUMBER_REGEX_SQL, DEFAULT_THRESHOLD, is_finite, parse_score, parse_score_strict, predict
from claimbench.operators import catalogue, metrics, selection
from claimbench.operators.calibration import apply_calibration, brier_scores, fit_isotonic, holdout_fraction, score_points
from claimbench.operators.labels import claim_label_set
from claimbench.operators.scoring import scored_claims
from claimbench.plans.defaults import BUSIEST_BATCHES_SQL, SCOPE_CTES_SQL, busiest_batches, busiest_standard
from claimbench.session import output_dir
from claimbench.sources.tables import Tables, load_tables

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp, whatever the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    day = F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")


def _scored(t: Tables, standard: str | None = None) -> DataFrame:
    return scored_claims(t.jobs, t.job_results, t.claim_labels, standard)


def scored_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """The busiest standard's scored claims: latest finished job, label, score, prediction."""
    t = load_tables(spark, source_dir)
    return _scored(t, busiest_standard(t))


def parse_score_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every result row's score text and the number it denotes (null when malformed)."""
    t = load_tables(spark, source_dir)
    raw = F.col("essentiality_likelihood")
    return t.job_results.select("job_id", raw.alias("raw"), parse_score(raw).alias("score"))


def parse_score_strict_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The busiest standard's score texts read as a database cast would; malformed text
    fails the query, whichever columns are read."""
    t = load_tables(spark, source_dir)
    raw = F.col("essentiality_likelihood")
    rows = t.job_results.where(F.col("standard") == F.lit(busiest_standard(t)))
    score = parse_score_strict(raw, "essentiality_likelihood")
    # As a filter, the check can't be optimized away with the column.
    return rows.where(raw.isNull() | score.isNotNull()).select("job_id", raw.alias("raw"), score.alias("score"))


def predict_essential(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every result row's 0/1 prediction at the 0.7 threshold."""
    t = load_tables(spark, source_dir)
    raw = F.col("essentiality_likelihood")
    return t.job_results.select("job_id", raw.alias("raw"), predict(parse_score(raw), DEFAULT_THRESHOLD).alias("prediction"))


def confusion_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """True and false positives and negatives of the busiest standard's scored claims."""
    return metrics.confusion_counts(scored_set(spark, source_dir))


def precision_recall_f1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision, recall and F1 of the essential class for the busiest standard."""
    return metrics.precision_recall_f1(scored_set(spark, source_dir))


def classification_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine figures of the busiest standard: record count, precision, recall, F1, accuracy, tp, tn, fp, fn."""
    return metrics.classification_metrics(scored_set(spark, source_dir))


def confusion_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 3x3 actual-by-predicted report with margins, each cell a count and its share of all records."""
    return metrics.confusion_table(metrics.confusion_counts(scored_set(spark, source_dir)))


def outcome_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The size of each of the four outcome groups, empty ones included."""
    return metrics.outcome_counts(metrics.confusion_counts(scored_set(spark, source_dir)))


def format_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four ratios of the busiest standard as two-decimal percentages."""
    return metrics.format_metrics(metrics.classification_metrics(scored_set(spark, source_dir)), "percent")


def label_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Selected claims of the busiest standard and how many carry ground truth."""
    t = load_tables(spark, source_dir)
    s = busiest_standard(t)
    selected = selection.latest_job_per_claim(t.jobs, t.job_results, s)
    return metrics.label_coverage(selected, claim_label_set(t.claim_labels, s))


def metrics_by_standard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine figures for every standard at once, each with its own latest jobs and labels."""
    t = load_tables(spark, source_dir)
    return metrics.classification_metrics(_scored(t), ["standard"])


def metrics_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine figures per scoring batch, each batch measured on its own latest scores."""
    t = load_tables(spark, source_dir)
    scored = scored_claims(t.jobs, t.job_results, t.claim_labels, busiest_standard(t), group_by=["batch_id"])
    return metrics.classification_metrics(scored, ["batch_id"])


def metrics_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine figures per UTC calendar month of job creation."""
    t = load_tables(spark, source_dir)
    scored = scored_claims(t.jobs, t.job_results, t.claim_labels, busiest_standard(t), group_by=[utc_month("created_at")])
    return metrics.classification_metrics(scored.withColumnRenamed("group_0", "month"), ["month"])


def metrics_by_claim_kind(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine figures for independent, dependent and unknown claims, first claims apart."""
    t = load_tables(spark, source_dir)
    claims = t.patent_claims.select(
        F.col("id").alias("claim_id"),
        F.when(F.col("is_independent"), F.lit("independent"))
        .when(~F.col("is_independent"), F.lit("dependent"))
        .otherwise(F.lit("unknown"))
        .alias("kind"),
        F.coalesce(F.col("number_in_patent") == 1, F.lit(False)).alias("first"),
    )
    scored = _scored(t, busiest_standard(t)).join(claims, "claim_id")
    return metrics.classification_metrics(scored, ["kind", "first"])


def threshold_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine figures at thresholds 0.00, 0.05, ..., 1.00."""
    return metrics.threshold_sweep(scored_set(spark, source_dir))


def best_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per standard, the score cut-off with the highest F1 over its scored claims, with F1 at 0.7 for comparison."""
    t = load_tables(spark, source_dir)
    return metrics.best_threshold(_scored(t), ["standard"])


def roc_auc_by_standard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per standard, the probability that an essential claim outscores a non-essential one."""
    t = load_tables(spark, source_dir)
    return metrics.roc_auc(_scored(t), ["standard"])


def score_calibration_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per standard and tenth of the score range, the mean score and the observed essential rate."""
    t = load_tables(spark, source_dir)
    return metrics.calibration_bins(_scored(t), ["standard"])


def approx_score_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles and quartiles of finite parsed scores per standard.

    ``percentile_approx`` merges fixed-size summaries per task, so its rank error is at
    most n / accuracy however the rows are spread.
    """
    t = load_tables(spark, source_dir)
    scores = t.job_results.where(F.col("standard").isNotNull()).select("standard", parse_score("essentiality_likelihood").alias("score"))
    finite = scores.where(is_finite(F.col("score")))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = finite.groupBy("standard").agg(
        F.percentile_approx("score", qs, accuracy).alias("_values"), F.count(F.lit(1)).alias("n")
    )
    return agg.select("standard", F.posexplode("_values").alias("_i", "value"), "n").select(
        "standard", F.element_at(qs, F.col("_i") + 1).alias("q"), "value", "n"
    )


def score_text_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Result rows per form of their score text: null, empty, number, special, padded or other."""
    t = load_tables(spark, source_dir)
    return catalogue.score_text_anomalies(t.job_results)


def batch_agreement_of(t: Tables, standard: str, batch_a: str, batch_b: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Agreement of two batches' latest predictions on the claims both scored."""

    jobs = t.jobs.where(F.col("batch_id").isin(batch_a, batch_b))
    latest = selection.latest_per_key(selection.result_candidates(jobs, t.job_results, standard), ["claim_id", "batch_id"])
    prediction = predict(parse_score("essentiality_likelihood"), threshold)
    common = latest.groupBy("claim_id").agg(
        *[F.max(F.when(F.col("batch_id") == F.lit(batch), prediction)).alias(name) for batch, name in ((batch_a, "pred_a"), (batch_b, "pred_b"))]
    ).where("claim_id IS NOT NULL AND pred_a IS NOT NULL AND pred_b IS NOT NULL")
    labelled = common.join(claim_label_set(t.claim_labels, standard), "claim_id", "left")
    a, b, label = F.col("pred_a"), F.col("pred_b"), F.col("label")
    return labelled.agg(
        F.count(F.lit(1)).alias("n_common"),
        F.count_if(a == b).alias("n_agree"),
        F.count_if((a == 0) & (b == 1)).alias("n_up"),
        F.count_if((a == 1) & (b == 0)).alias("n_down"),
        F.count_if(label.isNotNull() & (a == label)).alias("correct_a"),
        F.count_if(label.isNotNull() & (b == label)).alias("correct_b"),
    )


def batch_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two busiest batches compared on the busiest standard."""
    t = load_tables(spark, source_dir)
    a, b = busiest_batches(t, 2)
    return batch_agreement_of(t, busiest_standard(t), a, b)


# --- reference SQL ------------------------------------------------------------------
# Each constant states in SQL what the job of the same name returns over the source
# tables (registered as views under their names); tests compare the two.



def score_sql(expr: str) -> str:
    """SQL of the parsed score of a text expression (null unless it is a number)."""
    return f"CASE WHEN regexp_full_match({expr}, '{NUMBER_REGEX_SQL}') THEN TRY_CAST({expr} AS DOUBLE) END"


# The scored set of the busiest standard: one row per labelled claim with its latest
# finished job, parsed score and prediction at 0.7.
SCORED_SET_CTES_SQL = f"""{SCOPE_CTES_SQL},
cand AS (
  SELECT j.id AS job_id, j.claim_id, j.created_at, j.batch_id, r.essentiality_likelihood
  FROM jobs j JOIN job_results r ON r.job_id = j.id
  WHERE r.standard = (SELECT standard FROM scope)
),
latest AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY created_at DESC NULLS FIRST, job_id DESC, essentiality_likelihood DESC NULLS LAST) = 1
),
labels AS (
  SELECT claim_id, max(expected_essentiality) AS label FROM claim_labels
  WHERE standard = (SELECT standard FROM scope) AND expected_essentiality IN (0, 1)
  GROUP BY claim_id
),
scored AS (
  SELECT l.claim_id, l.job_id, l.essentiality_likelihood, lb.label, {score_sql("l.essentiality_likelihood")} AS score,
         CASE WHEN coalesce({score_sql("l.essentiality_likelihood")}, 0.0) > 0.7 THEN 1 ELSE 0 END AS prediction
  FROM latest l JOIN labels lb USING (claim_id)
),
counts AS (
  SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM scored
)"""

# The nine figures over a ``counts`` relation (with optional grouping columns first).
METRICS_SELECT_SQL = """
  tp + tn + fp + fn AS total_records,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
  (tp + tn)::DOUBLE / (tp + tn + fp + fn) AS accuracy,
  tp, tn, fp, fn"""

PARSE_SCORE_SQL = f"""
SELECT job_id, essentiality_likelihood AS raw, {score_sql("essentiality_likelihood")} AS score FROM job_results
"""

PREDICT_ESSENTIAL_SQL = f"""
SELECT job_id, essentiality_likelihood AS raw,
       CASE WHEN coalesce({score_sql("essentiality_likelihood")}, 0.0) > 0.7 THEN 1 ELSE 0 END AS prediction
FROM job_results
"""

CONFUSION_COUNTS_SQL = f"WITH {SCORED_SET_CTES_SQL} SELECT tp, tn, fp, fn FROM counts"

CLASSIFICATION_METRICS_SQL = f"WITH {SCORED_SET_CTES_SQL} SELECT {METRICS_SELECT_SQL} FROM counts WHERE tp + tn + fp + fn > 0"

PRECISION_RECALL_F1_SQL = f"""WITH {SCORED_SET_CTES_SQL}, m AS (SELECT {METRICS_SELECT_SQL} FROM counts WHERE tp + tn + fp + fn > 0)
SELECT precision, recall, f1 FROM m"""

OUTCOME_COUNTS_SQL = f"""WITH {SCORED_SET_CTES_SQL}
SELECT 'FP' AS outcome, fp AS n FROM counts UNION ALL SELECT 'FN', fn FROM counts
UNION ALL SELECT 'TP', tp FROM counts UNION ALL SELECT 'TN', tn FROM counts"""

LABEL_COVERAGE_SQL = f"""WITH {SCORED_SET_CTES_SQL}
SELECT count(*) AS n_rows, count(DISTINCT l.claim_id) AS n_claims, count(lb.label) AS n_labelled,
       count(*) FILTER (WHERE lb.label = 1) AS n_positive, count(*) FILTER (WHERE lb.label = 0) AS n_negative
FROM latest l LEFT JOIN labels lb USING (claim_id)"""

# The scored set of every standard at once, latest job per (claim, standard).
ALL_STANDARDS_SCORED_CTES_SQL = f"""
cand AS (
  SELECT j.id AS job_id, j.claim_id, j.created_at, r.standard, r.essentiality_likelihood
  FROM jobs j JOIN job_results r ON r.job_id = j.id WHERE r.standard IS NOT NULL
),
latest AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY claim_id, standard ORDER BY created_at DESC NULLS FIRST, job_id DESC, essentiality_likelihood DESC NULLS LAST) = 1
),
labels AS (
  SELECT claim_id, standard, max(expected_essentiality) AS label FROM claim_labels
  WHERE standard IS NOT NULL AND expected_essentiality IN (0, 1) GROUP BY claim_id, standard
),
scored AS (
  SELECT l.standard, l.claim_id, lb.label, {score_sql("l.essentiality_likelihood")} AS score,
         CASE WHEN coalesce({score_sql("l.essentiality_likelihood")}, 0.0) > 0.7 THEN 1 ELSE 0 END AS prediction
  FROM latest l JOIN labels lb USING (claim_id, standard)
)"""

METRICS_BY_STANDARD_SQL = f"""WITH {ALL_STANDARDS_SCORED_CTES_SQL},
counts AS (
  SELECT standard,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM scored GROUP BY standard
)
SELECT standard, {METRICS_SELECT_SQL} FROM counts"""


def _grouped_metrics_sql(group_expr: str, group_name: str, where: str) -> str:
    return f"""WITH {SCOPE_CTES_SQL},
cand AS (
  SELECT j.id AS job_id, j.claim_id, j.created_at, {group_expr} AS {group_name}, r.essentiality_likelihood
  FROM jobs j JOIN job_results r ON r.job_id = j.id
  WHERE r.standard = (SELECT standard FROM scope) AND {where}
),
latest AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY claim_id, {group_name} ORDER BY created_at DESC NULLS FIRST, job_id DESC, essentiality_likelihood DESC NULLS LAST) = 1
),
labels AS (
  SELECT claim_id, max(expected_essentiality) AS label FROM claim_labels
  WHERE standard = (SELECT standard FROM scope) AND expected_essentiality IN (0, 1) GROUP BY claim_id
),
scored AS (
  SELECT l.{group_name}, lb.label,
         CASE WHEN coalesce({score_sql("l.essentiality_likelihood")}, 0.0) > 0.7 THEN 1 ELSE 0 END AS prediction
  FROM latest l JOIN labels lb USING (claim_id)
),
counts AS (
  SELECT {group_name},
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM scored GROUP BY {group_name}
)
SELECT {group_name}, {METRICS_SELECT_SQL} FROM counts"""


METRICS_BY_BATCH_SQL = _grouped_metrics_sql("j.batch_id", "batch_id", "j.batch_id IS NOT NULL")
METRICS_BY_MONTH_SQL = _grouped_metrics_sql(
    "CAST(date_trunc('month', timezone('UTC', j.created_at)) AS DATE)", "month", "j.created_at IS NOT NULL"
)

METRICS_BY_CLAIM_KIND_SQL = f"""WITH {SCORED_SET_CTES_SQL},
kinds AS (
  SELECT s.label, s.prediction,
         CASE WHEN c.is_independent THEN 'independent' WHEN NOT c.is_independent THEN 'dependent' ELSE 'unknown' END AS kind,
         coalesce(c.number_in_patent = 1, false) AS first
  FROM scored s JOIN patent_claims c ON c.id = s.claim_id
),
kcounts AS (
  SELECT kind, first,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM kinds GROUP BY kind, first
)
SELECT kind, first, {METRICS_SELECT_SQL} FROM kcounts"""

THRESHOLD_SWEEP_SQL = f"""WITH {SCORED_SET_CTES_SQL},
ladder AS (SELECT k / 20.0 AS threshold FROM range(0, 21) r(k)),
swept AS (
  SELECT t.threshold,
         count(*) FILTER (WHERE s.label = 1 AND coalesce(s.score, 0.0) > t.threshold) AS tp,
         count(*) FILTER (WHERE s.label = 0 AND NOT coalesce(s.score, 0.0) > t.threshold) AS tn,
         count(*) FILTER (WHERE s.label = 0 AND coalesce(s.score, 0.0) > t.threshold) AS fp,
         count(*) FILTER (WHERE s.label = 1 AND NOT coalesce(s.score, 0.0) > t.threshold) AS fn
  FROM ladder t, scored s GROUP BY t.threshold
)
SELECT threshold, {METRICS_SELECT_SQL} FROM swept"""

ROC_AUC_BY_STANDARD_SQL = f"""WITH {ALL_STANDARDS_SCORED_CTES_SQL},
pairs AS (
  SELECT p.standard,
         sum(CASE WHEN coalesce(p.score, 0.0) > coalesce(n.score, 0.0) THEN 1.0
                  WHEN coalesce(p.score, 0.0) = coalesce(n.score, 0.0) THEN 0.5 ELSE 0.0 END) AS wins
  FROM scored p JOIN scored n ON p.standard = n.standard AND p.label = 1 AND n.label = 0
  GROUP BY p.standard
),
sizes AS (
  SELECT standard, count(*) FILTER (WHERE label = 1) AS n_positive, count(*) FILTER (WHERE label = 0) AS n_negative
  FROM scored GROUP BY standard
)
SELECT s.standard, s.n_positive, s.n_negative, p.wins / (s.n_positive * s.n_negative) AS auc
FROM sizes s JOIN pairs p USING (standard) WHERE s.n_positive > 0 AND s.n_negative > 0"""

SCORE_CALIBRATION_BINS_SQL = f"""WITH {ALL_STANDARDS_SCORED_CTES_SQL}
SELECT standard, CAST(least(floor(score * 10), 9) AS INTEGER) AS band, count(*) AS n,
       avg(score) AS mean_score, avg(label::DOUBLE) AS positive_rate
FROM scored WHERE isfinite(score) AND score >= 0 AND score <= 1
GROUP BY standard, band"""

SCORE_TEXT_ANOMALIES_SQL = f"""
WITH forms AS (
  SELECT CASE
    WHEN essentiality_likelihood IS NULL THEN 'null'
    WHEN essentiality_likelihood = '' THEN 'empty'
    WHEN isfinite({score_sql("essentiality_likelihood")}) THEN 'number'
    WHEN {score_sql("essentiality_likelihood")} IS NOT NULL THEN 'special'
    WHEN regexp_full_match(regexp_replace(essentiality_likelihood, '^\\s+|\\s+$', '', 'g'), '{NUMBER_REGEX_SQL}') THEN 'padded'
    ELSE 'other' END AS form
  FROM job_results
)
SELECT form, count(*) AS n FROM forms GROUP BY form"""

BEST_THRESHOLD_SQL = f"""WITH {ALL_STANDARDS_SCORED_CTES_SQL},
cands AS (
  SELECT DISTINCT standard, coalesce(score, 0.0) AS threshold FROM scored WHERE isfinite(coalesce(score, 0.0))
  UNION SELECT DISTINCT standard, 0.7 FROM scored
),
curve AS (
  SELECT c.standard, c.threshold,
         count(*) FILTER (WHERE s.label = 1 AND coalesce(s.score, 0.0) > c.threshold) AS tp,
         count(*) FILTER (WHERE s.label = 0 AND coalesce(s.score, 0.0) > c.threshold) AS fp,
         count(*) FILTER (WHERE s.label = 1 AND NOT coalesce(s.score, 0.0) > c.threshold) AS fn
  FROM cands c JOIN scored s USING (standard) GROUP BY c.standard, c.threshold
),
f AS (
  SELECT standard, threshold,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall
  FROM curve
)
SELECT b.standard, b.threshold, b.f1, b.precision, b.recall, d.f1 AS f1_at_default
FROM (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY standard ORDER BY f1 DESC, threshold) = 1) b
JOIN f d ON d.standard = b.standard AND d.threshold = 0.7"""

BATCH_AGREEMENT_SQL = f"""WITH {SCOPE_CTES_SQL},
batches AS ({BUSIEST_BATCHES_SQL}),
cand AS (
  SELECT j.id AS job_id, j.claim_id, j.created_at, j.batch_id, r.essentiality_likelihood
  FROM jobs j JOIN job_results r ON r.job_id = j.id
  WHERE r.standard = (SELECT standard FROM scope) AND j.batch_id IN (SELECT batch_id FROM batches)
),
latest AS (
  SELECT claim_id, batch_id, CASE WHEN coalesce({score_sql("essentiality_likelihood")}, 0.0) > 0.7 THEN 1 ELSE 0 END AS pred
  FROM cand
  QUALIFY row_number() OVER (PARTITION BY claim_id, batch_id ORDER BY created_at DESC NULLS FIRST, job_id DESC, essentiality_likelihood DESC NULLS LAST) = 1
),
a AS (SELECT claim_id, pred FROM latest WHERE batch_id = (SELECT batch_id FROM batches WHERE batch_rank = 1)),
b AS (SELECT claim_id, pred FROM latest WHERE batch_id = (SELECT batch_id FROM batches WHERE batch_rank = 2)),
labels AS (
  SELECT claim_id, max(expected_essentiality) AS label FROM claim_labels
  WHERE standard = (SELECT standard FROM scope) AND expected_essentiality IN (0, 1) GROUP BY claim_id
)
SELECT count(*) AS n_common, count(*) FILTER (WHERE a.pred = b.pred) AS n_agree,
       count(*) FILTER (WHERE a.pred = 0 AND b.pred = 1) AS n_up, count(*) FILTER (WHERE a.pred = 1 AND b.pred = 0) AS n_down,
       count(*) FILTER (WHERE l.label IS NOT NULL AND a.pred = l.label) AS correct_a,
       count(*) FILTER (WHERE l.label IS NOT NULL AND b.pred = l.label) AS correct_b
FROM a JOIN b USING (claim_id) LEFT JOIN labels l USING (claim_id)"""

APPROX_SCORE_QUANTILE_COUNTS_SQL = f"""
SELECT standard, count(*) AS n FROM job_results
WHERE standard IS NOT NULL AND isfinite({score_sql("essentiality_likelihood")}) GROUP BY standard"""


def calibrate_scores(t: Tables, folder: str, holdout: float = 0.2, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Fit isotonic calibration per standard on most labelled claims and measure it on the
    rest: returns (steps, held-out Brier scores of raw and calibrated probabilities).

    Claims are scored once; their counts per score are written to ``folder`` and read for both.
    """
    scored = _scored(t).withColumn("held_out", holdout_fraction("claim_id", seed) < F.lit(holdout))
    score_points(scored, ["standard", "held_out"]).write.parquet(folder)
    points = scored.sparkSession.read.parquet(folder)
    steps = fit_isotonic(points.where(~F.col("held_out")))
    return steps, brier_scores(apply_calibration(points.where("held_out"), steps))


def learned_score_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per standard, the isotonic steps from score to probability of essentiality, with the
    held-out Brier scores of raw scores and of the calibration."""
    t = load_tables(spark, source_dir)
    steps, report = calibrate_scores(t, output_dir(spark, "calibration"))
    return steps.join(report, "standard", "left").select(
        "standard", "score_from", "score_to", "probability", "n", "n_test", "brier_raw", "brier_calibrated"
    )


def _cell_sql(count: str) -> str:
    return f"({count})::VARCHAR || ' (' || printf('%.1f', CASE WHEN t = 0 THEN 0.0 ELSE ({count})::DOUBLE / t * 100.0::DOUBLE END) || '%)'"


CONFUSION_TABLE_SQL = f"""WITH {SCORED_SET_CTES_SQL},
c AS (SELECT *, tp + tn + fp + fn AS t FROM counts)
SELECT 'Positive' AS actual, {_cell_sql("tp")} AS positive, {_cell_sql("fn")} AS negative, {_cell_sql("tp + fn")} AS total FROM c
UNION ALL
SELECT 'Negative', {_cell_sql("fp")}, {_cell_sql("tn")}, {_cell_sql("fp + tn")} FROM c
UNION ALL
SELECT 'Total', {_cell_sql("tp + fp")}, {_cell_sql("fn + tn")}, {_cell_sql("t")} FROM c"""

FORMAT_METRICS_SQL = f"""WITH {SCORED_SET_CTES_SQL},
m AS (SELECT {METRICS_SELECT_SQL} FROM counts WHERE tp + tn + fp + fn > 0)
SELECT printf('%.2f', precision * 100) || '%' AS precision, printf('%.2f', recall * 100) || '%' AS recall,
       printf('%.2f', f1 * 100) || '%' AS f1, printf('%.2f', accuracy * 100) || '%' AS accuracy
FROM m"""

# The busiest standard's score texts read strictly: blanks around a number are allowed and any
# other malformed text stops the query.
PARSE_SCORE_STRICT_SQL = f"""WITH {SCOPE_CTES_SQL}
SELECT job_id, essentiality_likelihood AS raw,
       CASE WHEN essentiality_likelihood IS NULL THEN NULL
            WHEN regexp_full_match(trim(essentiality_likelihood, ' \t\n\r\f\v'), '{NUMBER_REGEX_SQL}')
              THEN TRY_CAST(trim(essentiality_likelihood, ' \t\n\r\f\v') AS DOUBLE)
            ELSE error('invalid essentiality_likelihood text: ' || essentiality_likelihood) END AS score
FROM job_results WHERE standard = (SELECT standard FROM scope)"""
