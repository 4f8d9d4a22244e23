"""Choosing the scoring an evaluation trusts: each claim's latest finished job.

A candidate is a (job, result row) pair. Per key (the claim, plus a standard, batch or
month when evaluating by group) the latest candidate wins: the greatest creation time
with a null time counting as latest, then the greatest job id, then the greatest score
text with null lowest. Filters on jobs and results always run before this choice, so
"latest" means the latest job that matches them.

The choice is a ``row_number() == 1`` window. Spark plans it with a partial
``WindowGroupLimit`` before the shuffle, so a claim re-scored millions of times sends at
most one row per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbench.operators.filters import filter_standard
from claimbench.operators.ranking import leading_bytes_bucket, number_rows

LATEST_COLUMNS = ("claim_id", "job_id", "created_at", "batch_id", "essentiality_likelihood")


def latest_order() -> list[Column]:
    return [
        F.col("created_at").desc_nulls_first(),
        F.col("job_id").desc(),
        F.col("essentiality_likelihood").desc_nulls_last(),
    ]


def result_candidates(
    jobs: DataFrame,
    results: DataFrame,
    standard: str | None = None,
    non_null_standard: bool = False,
    result_columns: Sequence[str] = ("standard", "essentiality_likelihood"),
) -> DataFrame:
    """(job, result row) pairs: job_id, claim_id, created_at, batch_id and result columns."""
    r = filter_standard(results, standard)
    if non_null_standard:
        r = r.where(F.col("standard").isNotNull())
    j = jobs.select(F.col("id").alias("job_id"), "claim_id", "created_at", "batch_id")
    return j.join(r.select("job_id", *result_columns), "job_id", "inner")


def latest_per_key(candidates: DataFrame, keys: Sequence[str] = ("claim_id",)) -> DataFrame:
    """Keep the latest candidate per key."""
    w = Window.partitionBy(*keys).orderBy(*latest_order())
    return candidates.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_job_per_claim(jobs: DataFrame, results: DataFrame, standard: str) -> DataFrame:
    """Each claim's latest job with a result for the standard: claim_id, job_id,
    created_at, batch_id and the raw essentiality text."""
    return latest_per_key(result_candidates(jobs, results, standard)).select(*LATEST_COLUMNS)


def limit_claims(selected: DataFrame, n: int, key: str = "claim_id") -> DataFrame:
    """The ``n`` rows with the smallest key in binary text order (a null key last);
    ``n <= 0`` keeps all.

    Numbered in parallel by key prefix rather than by a single top-n task, so a limit of
    millions of claims costs the same as any other shuffle.
    """
    if n <= 0:
        return selected
    numbered = number_rows(
        selected,
        order=[F.col(key).asc_nulls_last()],
        bucket=F.coalesce(leading_bytes_bucket(key), F.lit(1 << 24)),
        position="_position",
        group_size=None,
        limit=int(n),
    )
    return numbered.drop("_position")


def _latest_struct(*payload: str) -> Column:
    """A struct whose maximum is the latest job: null time first, then time, then id."""
    return F.struct(
        F.col("created_at").isNull().alias("_undated"),
        F.col("created_at").alias("_created_at"),
        F.col("id").alias("_id"),
        *[F.col(p) for p in payload],
    )


def pending_newer_jobs(jobs: DataFrame, results: DataFrame) -> DataFrame:
    """Claims whose newest job has no result yet: the newest job and the newest finished
    job the evaluations actually use (null when no job of the claim is finished).

    One partially aggregated group-by over jobs; results are reduced to distinct job ids
    before the join.
    """
    finished = results.select("job_id").distinct().withColumn("_finished", F.lit(True))
    flagged = jobs.join(finished, jobs["id"] == finished["job_id"], "left").select(
        "id", "claim_id", "created_at", F.coalesce("_finished", F.lit(False)).alias("_finished")
    )
    newest = flagged.groupBy("claim_id").agg(
        F.max(_latest_struct("_finished")).alias("_newest"),
        F.max(F.when(F.col("_finished"), _latest_struct())).alias("_used"),
    )
    return newest.where(~F.col("_newest._finished")).select(
        "claim_id",
        F.col("_newest._id").alias("newest_job_id"),
        F.col("_newest._created_at").alias("newest_created_at"),
        F.col("_used._id").alias("used_job_id"),
        F.col("_used._created_at").alias("used_created_at"),
    )


def rescoring_volume(jobs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` claims with the most jobs, largest first (ties by claim id), with their
    distinct batches and first and last creation times. A top-k report: the limit is the
    feature, and Spark keeps only k rows per task before the final merge."""
    per_claim = jobs.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.count_distinct("batch_id").alias("n_batches"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
    order = [F.col("n_jobs").desc(), F.col("claim_id").asc_nulls_last()]
    top = per_claim.orderBy(*order).limit(int(k))
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "claim_id",
        "n_jobs",
        "n_batches",
        "first_created_at",
        "last_created_at",
    )
