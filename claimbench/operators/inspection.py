"""Reviewing individual cases: outcome numbering, paging and error exports.

Long texts (claim wording and the scorer's reasoning) never travel through the shuffles
that choose jobs. They are joined back only for the rows being shown or exported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbench.functions.formatting import is_missing_text
from claimbench.operators.ranking import leading_bytes_bucket, number_rows
from claimbench.sources.tables import Tables

_REASONING = ("essentiality_reasoning", "implementation_likelihood", "implementation_reasoning")


def number_outcomes(tagged: DataFrame) -> DataFrame:
    """Position 1..n of each claim within its outcome, in binary claim id order, and the
    outcome's size. Large outcome groups are numbered in parallel by claim id prefix."""
    return number_rows(
        tagged,
        order=[F.col("claim_id").asc()],
        bucket=leading_bytes_bucket("claim_id"),
        by=["outcome"],
        position="position",
        group_size="n_in_outcome",
    )


def page_of_outcome(numbered: DataFrame, outcome: str, offset: int = 0, size: int = 1) -> DataFrame:
    """Cases of one outcome at positions offset+1 .. offset+size; an offset at or past the
    group's size starts again from the first case."""
    start = F.when(F.lit(int(offset)) >= F.col("n_in_outcome"), F.lit(0)).otherwise(F.lit(int(offset)))
    rows = numbered.where(F.col("outcome") == F.lit(outcome))
    return rows.where((F.col("position") > start) & (F.col("position") <= start + F.lit(int(size))))


def chosen_results(scored: DataFrame, results: DataFrame, standard: str | None) -> DataFrame:
    """Add the reasoning of the result row each scored claim was measured on.

    The chosen row is the job's result for the standard with the chosen score text; if a
    job holds several such rows, the greatest reasoning is shown. Results are first cut to
    the scored jobs, then reduced to one row per (job, score text).
    """
    r = results if standard is None else results.where(F.col("standard") == F.lit(standard))
    r = r.select(F.col("job_id").alias("_job"), F.col("essentiality_likelihood").alias("_text"), *_REASONING)
    r = r.join(scored.select(F.col("job_id").alias("_job")).distinct(), "_job", "left_semi")
    one = r.groupBy("_job", "_text").agg(F.max(F.struct(*_REASONING)).alias("_r"))
    cond = (F.col("job_id") == F.col("_job")) & F.col("essentiality_likelihood").eqNullSafe(F.col("_text"))
    joined = scored.join(one, cond, "left")
    return joined.select(*scored.columns, *[F.col(f"_r.{c}").alias(c) for c in _REASONING])


def claim_details(t: Tables) -> DataFrame:
    """claim_id with claim number, publication number, independence and claim text."""
    claims = t.patent_claims.select(
        F.col("id").alias("claim_id"),
        "patent_id",
        F.col("number_in_patent").alias("claim_number"),
        F.col("text").alias("claim_text"),
        "is_independent",
    )
    patents = t.patents.select(F.col("id").alias("patent_id"), "publication_number")
    return claims.join(patents, "patent_id", "left").drop("patent_id")


def with_details(cases: DataFrame, t: Tables, standard: str | None) -> DataFrame:
    return chosen_results(cases, t.job_results, standard).join(claim_details(t), "claim_id", "left")


INSPECT_COLUMNS = (
    "position",
    "n_in_outcome",
    "job_id",
    "claim_id",
    "claim_number",
    "publication_number",
    "is_independent",
    "claim_text",
    "essentiality_likelihood",
    "implementation_likelihood",
    "essentiality_reasoning",
    "implementation_reasoning",
)

ERROR_COLUMNS = (
    "claim_id",
    "job_id",
    "outcome",
    "claim_number",
    "publication_number",
    "claim_text",
    "essentiality_likelihood",
    "essentiality_reasoning",
    "implementation_reasoning",
)


def inspect_outcome(tagged: DataFrame, t: Tables, standard: str | None, outcome: str, offset: int = 0, size: int = 1) -> DataFrame:
    """One page of cases with their texts.

    The page is found first. It has at most ``size`` rows, so its ids become scan filters, and
    only the texts that are shown are read and moved.
    """
    page = page_of_outcome(number_outcomes(tagged), outcome, offset, size)
    shown = page.collect()
    wanted = {
        "patent_claims": F.col("id").isin([r["claim_id"] for r in shown]),
        "job_results": F.col("job_id").isin([r["job_id"] for r in shown]),
    }
    texts = Tables(t.spark, t.source_dir, reader=lambda name: t.get(name).where(wanted.get(name, F.lit(True))))
    return with_details(t.spark.createDataFrame(shown, page.schema), texts, standard).select(*INSPECT_COLUMNS)


def error_cases(tagged: DataFrame, t: Tables, standard: str | None) -> DataFrame:
    """Every false positive and false negative with its claim text and reasoning, whole."""
    errors = tagged.where(F.col("outcome").isin("FP", "FN"))
    return with_details(errors, t, standard).select(*ERROR_COLUMNS)


def flag_missing_reasoning(tagged: DataFrame, results: DataFrame, standard: str | None) -> DataFrame:
    """Per scored claim, whether the chosen result's reasoning is null or empty.

    Texts become flags in the scan and are never shuffled. If a job holds several results with
    the chosen score text, the one with the most reasoning counts, essentiality first.
    """
    r = results if standard is None else results.where(F.col("standard") == F.lit(standard))
    present = F.struct(
        (~is_missing_text("essentiality_reasoning")).alias("essentiality"), (~is_missing_text("implementation_reasoning")).alias("implementation")
    )
    flags = r.groupBy(F.col("job_id").alias("_job"), F.col("essentiality_likelihood").alias("_text")).agg(F.max(present).alias("_present"))
    chosen = (F.col("job_id") == F.col("_job")) & F.col("essentiality_likelihood").eqNullSafe(F.col("_text"))
    return tagged.join(flags, chosen, "left").select(
        "claim_id",
        "outcome",
        (~F.coalesce("_present.essentiality", F.lit(False))).alias("no_essentiality_reasoning"),
        (~F.coalesce("_present.implementation", F.lit(False))).alias("no_implementation_reasoning"),
    )
