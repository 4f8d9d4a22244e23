"""Ground-truth labels: usable rows, one label per claim, and label-table hygiene.

A label row says whether a claim is essential (1) or not (0) to a standard. The table
holds repeats, conflicts and unusable values, so every evaluation first reduces it to one
label per (claim, standard) with a positive winning, in a partially aggregated group-by
that never ships more than one row per key out of a map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbench.operators.joins import project_claim_rows
from claimbench.sources.tables import Tables

VALUE_COLUMN = "expected_essentiality"


def usable_labels(claim_labels: DataFrame, standard: str | None = None) -> DataFrame:
    """Label rows valued 0 or 1 with a non-null standard, optionally of one standard."""
    rows = claim_labels.where(F.col(VALUE_COLUMN).isin(0, 1) & F.col("standard").isNotNull())
    if standard is not None:
        rows = rows.where(F.col("standard") == F.lit(standard))
    return rows


def binary_labels(claim_labels: DataFrame, standard: str) -> DataFrame:
    """One standard's usable rows as (claim_id, label); repeats and conflicts stay."""
    return usable_labels(claim_labels, standard).select("claim_id", F.col(VALUE_COLUMN).cast("int").alias("label"))


def merge_label_sets(claim_labels: DataFrame) -> DataFrame:
    """One row per (claim_id, standard): label (1 wins), n_rows and conflicting."""
    return (
        usable_labels(claim_labels)
        .groupBy("claim_id", "standard")
        .agg(
            F.max(F.col(VALUE_COLUMN)).cast("int").alias("label"),
            F.count(F.lit(1)).alias("n_rows"),
            (F.max(F.col(VALUE_COLUMN)) != F.min(F.col(VALUE_COLUMN))).alias("conflicting"),
        )
    )


def merged_labels(claim_labels: DataFrame, standard: str | None = None) -> DataFrame:
    """(claim_id, standard, label) with one label per claim and standard, positive winning.

    With ``standard`` given, only that standard's labels are merged.
    """
    return (
        usable_labels(claim_labels, standard)
        .groupBy("claim_id", "standard")
        .agg(F.max(F.col(VALUE_COLUMN)).cast("int").alias("label"))
    )


def claim_label_set(claim_labels: DataFrame, standard: str) -> DataFrame:
    """(claim_id, label) for one standard, one row per claim."""
    return merged_labels(claim_labels, standard).select("claim_id", "label")


def project_labels(t: Tables, organization: str, name: str, standard: str) -> DataFrame:
    """One standard's labels restricted to the claims of a project's patents."""
    claims = project_claim_rows(t, organization, name).select(F.col("id").alias("claim_id"))
    labels = usable_labels(t.claim_labels, standard).join(claims, "claim_id", "left_semi")
    return labels.groupBy("claim_id").agg(F.max(F.col(VALUE_COLUMN)).cast("int").alias("label"))


def labelled_jobs(jobs: DataFrame, claim_labels: DataFrame, standard: str) -> DataFrame:
    """Jobs whose claim has a usable label for the standard, each job once."""
    ids = usable_labels(claim_labels, standard).select("claim_id").distinct()
    return jobs.join(ids, "claim_id", "left_semi").select("id", "claim_id", "batch_id", "created_at")


def label_conflicts(claim_labels: DataFrame) -> DataFrame:
    """(claim_id, standard) pairs, null standard included, whose rows conflict (0 and 1),
    repeat, or hold a value other than 0 and 1."""
    v = F.col(VALUE_COLUMN)
    grouped = claim_labels.groupBy("claim_id", "standard").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(v == 1).alias("n_positive"),
        F.count_if(v == 0).alias("n_negative"),
        F.count_if(v.isNull() | ~v.isin(0, 1)).alias("n_other"),
        F.count_distinct(v).alias("_n_values"),
        F.max(v.isNull().cast("int")).alias("_has_null"),
    )
    repeated = F.col("n_rows") > F.col("_n_values") + F.col("_has_null")
    flagged = ((F.col("n_positive") > 0) & (F.col("n_negative") > 0)) | repeated | (F.col("n_other") > 0)
    return grouped.where(flagged).select("claim_id", "standard", "n_rows", "n_positive", "n_negative", "n_other")


def unscored_labelled_claims(t: Tables) -> DataFrame:
    """Labelled (claim, standard) pairs that no finished job has scored for that standard.

    has_jobs tells whether the claim has any job at all, known_claim whether the claim
    exists. Jobs are collapsed to distinct keys before any join, so a claim scored a
    million times costs one row after the map-side aggregation.
    """
    labels = merged_labels(t.claim_labels)
    scored_pairs = (
        t.jobs.select(F.col("id").alias("job_id"), "claim_id")
        .join(t.job_results.select("job_id", "standard").where(F.col("standard").isNotNull()), "job_id")
        .select("claim_id", "standard")
        .distinct()
    )
    unscored = labels.join(scored_pairs, ["claim_id", "standard"], "left_anti")
    job_claims = t.jobs.select("claim_id").distinct().withColumn("has_jobs", F.lit(True))
    known = t.patent_claims.select(F.col("id").alias("claim_id")).distinct().withColumn("known_claim", F.lit(True))
    return (
        unscored.join(job_claims, "claim_id", "left")
        .join(known, "claim_id", "left")
        .select(
            "claim_id",
            "standard",
            "label",
            F.coalesce("has_jobs", F.lit(False)).alias("has_jobs"),
            F.coalesce("known_claim", F.lit(False)).alias("known_claim"),
        )
    )
