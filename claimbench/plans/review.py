"""Review jobs: outcome tags, paging through cases and error exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimbench.operators import inspection, metrics
from claimbench.operators.scoring import scored_claims
from claimbench.plans.defaults import busiest_standard
from claimbench.plans.measurement import SCORED_SET_CTES_SQL
from claimbench.session import output_dir
from claimbench.sources.sinks import write_parquet
from claimbench.sources.tables import Tables, load_tables

DEFAULT_OUTCOME = "FN"


def tagged_claims(t: Tables, standard: str) -> DataFrame:
    scored = scored_claims(t.jobs, t.job_results, t.claim_labels, standard)
    return metrics.tag_outcomes(scored)


def tag_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each scored claim of the busiest standard tagged TP, TN, FP or FN."""
    t = load_tables(spark, source_dir)
    return tagged_claims(t, busiest_standard(t)).select("claim_id", "job_id", "label", "prediction", "outcome")


def number_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each scored claim's position i of n within its outcome, in claim id order, for paging."""
    t = load_tables(spark, source_dir)
    numbered = inspection.number_outcomes(tagged_claims(t, busiest_standard(t)))
    return numbered.select("claim_id", "outcome", "position", "n_in_outcome")


def inspect_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first false-negative case with its claim text and reasoning."""
    t = load_tables(spark, source_dir)
    s = busiest_standard(t)
    return inspection.inspect_outcome(tagged_claims(t, s), t, s, DEFAULT_OUTCOME, 0, 1)


def flag_missing_reasoning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per scored claim, whether the chosen result's essentiality or implementation reasoning is missing."""
    t = load_tables(spark, source_dir)
    s = busiest_standard(t)
    return inspection.flag_missing_reasoning(tagged_claims(t, s), t.job_results, s)


def export_error_cases(t: Tables, standard: str, path: str) -> DataFrame:
    """Write every misclassified case to ``path`` (overwriting) and return what was written."""
    write_parquet(inspection.error_cases(tagged_claims(t, standard), t, standard), path)
    return t.spark.read.parquet(path)


def error_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every false positive and false negative with claim text and reasoning, written to a folder for study."""
    t = load_tables(spark, source_dir)
    return export_error_cases(t, busiest_standard(t), output_dir(spark, "error-cases"))


# --- reference SQL ------------------------------------------------------------------

_TAGGED_CTES_SQL = f"""{SCORED_SET_CTES_SQL},
tagged AS (
  SELECT claim_id, job_id, essentiality_likelihood, label, prediction,
         CASE WHEN label = 0 AND prediction = 1 THEN 'FP' WHEN label = 1 AND prediction = 0 THEN 'FN'
              WHEN label = 1 AND prediction = 1 THEN 'TP' ELSE 'TN' END AS outcome
  FROM scored
),
chosen AS (
  SELECT t.*, r.essentiality_reasoning, r.implementation_likelihood, r.implementation_reasoning
  FROM tagged t LEFT JOIN job_results r
    ON r.job_id = t.job_id AND r.standard = (SELECT standard FROM scope)
   AND r.essentiality_likelihood IS NOT DISTINCT FROM t.essentiality_likelihood
  QUALIFY row_number() OVER (PARTITION BY t.claim_id ORDER BY r.essentiality_reasoning DESC NULLS LAST,
                             r.implementation_likelihood DESC NULLS LAST, r.implementation_reasoning DESC NULLS LAST) = 1
),
detailed AS (
  SELECT ch.*, c.number_in_patent AS claim_number, p.publication_number, c.text AS claim_text, c.is_independent
  FROM chosen ch LEFT JOIN patent_claims c ON c.id = ch.claim_id LEFT JOIN patents p ON p.id = c.patent_id
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY outcome ORDER BY claim_id) AS position,
         count(*) OVER (PARTITION BY outcome) AS n_in_outcome
  FROM detailed
)"""

TAG_OUTCOMES_SQL = f"WITH {_TAGGED_CTES_SQL} SELECT claim_id, job_id, label, prediction, outcome FROM tagged"

NUMBER_OUTCOMES_SQL = f"WITH {_TAGGED_CTES_SQL} SELECT claim_id, outcome, position, n_in_outcome FROM numbered"

INSPECT_OUTCOME_SQL = f"""WITH {_TAGGED_CTES_SQL}
SELECT position, n_in_outcome, job_id, claim_id, claim_number, publication_number, is_independent, claim_text,
       essentiality_likelihood, implementation_likelihood, essentiality_reasoning, implementation_reasoning
FROM numbered WHERE outcome = '{DEFAULT_OUTCOME}' AND position = 1"""

FLAG_MISSING_REASONING_SQL = f"""WITH {_TAGGED_CTES_SQL}
SELECT claim_id, outcome, coalesce(essentiality_reasoning, '') = '' AS no_essentiality_reasoning,
       coalesce(implementation_reasoning, '') = '' AS no_implementation_reasoning
FROM chosen"""

ERROR_CASES_SQL = f"""WITH {_TAGGED_CTES_SQL}
SELECT claim_id, job_id, outcome, claim_number, publication_number, claim_text, essentiality_likelihood,
       essentiality_reasoning, implementation_reasoning
FROM detailed WHERE outcome IN ('FP', 'FN')"""
