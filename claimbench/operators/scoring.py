"""The scored set: labelled claims with their latest finished job, score and prediction.

One row per key (the claim, plus the standard or another grouping) that has both a merged
label and a finished job. The latest job is chosen before labels are joined: Spark limits
each key to one row per map task ahead of the choice's shuffle, so a claim re-scored millions
of times costs no more than any other, and the label join then sees one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbench.functions.scores import DEFAULT_THRESHOLD, parse_score, predict
from claimbench.operators.labels import merged_labels
from claimbench.operators.selection import latest_per_key

SCORED_COLUMNS = ("claim_id", "job_id", "created_at", "batch_id", "essentiality_likelihood", "label", "score", "prediction")


def add_prediction(df: DataFrame, threshold: float = DEFAULT_THRESHOLD, allow_blanks: bool = False, text: str = "essentiality_likelihood") -> DataFrame:
    """Parse the score text into ``score`` and add the 0/1 ``prediction``."""
    return df.withColumn("score", parse_score(text, allow_blanks)).withColumn("prediction", predict("score", threshold))


def score_candidates(
    candidates: DataFrame,
    labels: DataFrame,
    keys: Sequence[str],
    label_keys: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
    allow_blanks: bool = False,
) -> DataFrame:
    """Latest candidate per ``keys`` among labelled claims, with label, score and prediction.

    ``labels`` has ``label_keys`` (a subset of ``keys``) and ``label``, one row per key.
    """
    label_keys = list(label_keys)
    # The choice runs first: its partial top-1 per map task bounds what crosses the network
    # by one row per key and task, however many jobs a hot claim has. Joining labels before
    # it would shuffle every job of a hot claim into one task.
    latest = latest_per_key(candidates, keys)
    return add_prediction(latest.join(labels.select(*label_keys, "label"), label_keys, "inner"), threshold, allow_blanks)


def scored_claims(
    jobs: DataFrame,
    results: DataFrame,
    claim_labels: DataFrame,
    standard: str | None = None,
    group_by: Sequence[str | Column] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """The scored set for one standard, or for every non-null standard at once.

    ``group_by`` adds job-level grouping (for example the batch or the creation month) to
    the latest-job key, so each group keeps its own latest job. Column expressions are
    added to the jobs before the choice; named columns must exist on jobs. Rows whose
    grouping value is null are left out.
    """
    group_cols: list[str] = []
    for i, g in enumerate(group_by):
        if isinstance(g, str):
            group_cols.append(g)
        else:
            name = f"group_{i}"
            jobs = jobs.withColumn(name, g)
            group_cols.append(name)
    for g in group_cols:
        jobs = jobs.where(F.col(g).isNotNull())

    if standard is not None:
        label_keys = ["claim_id"]
        labels = merged_labels(claim_labels, standard).select("claim_id", "label")
        std_cols: list[str] = []
    else:
        label_keys = ["claim_id", "standard"]
        labels = merged_labels(claim_labels)
        std_cols = ["standard"]

    extra = [g for g in group_cols if g not in ("batch_id", "created_at")]
    j = jobs.select(F.col("id").alias("job_id"), "claim_id", "created_at", "batch_id", *extra)
    r = results.where(F.col("standard").isNotNull()) if standard is None else results.where(F.col("standard") == F.lit(standard))
    candidates = j.join(r.select("job_id", "standard", "essentiality_likelihood"), "job_id", "inner")
    keys = ["claim_id", *std_cols, *group_cols]
    scored = score_candidates(candidates, labels, keys, label_keys, threshold)
    groups = [g for g in group_cols if g not in std_cols and g not in SCORED_COLUMNS]
    return scored.select(*std_cols, *groups, *SCORED_COLUMNS)


def score_listed_claims(
    listed: DataFrame,
    jobs: DataFrame,
    results: DataFrame,
    batch_id: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Score saved label sets: ``listed`` holds one row per (set, claim_id) with ``label``.

    Candidates are jobs on a listed claim with a result row of any standard, in the given
    batch or, without one, in any non-null batch. The latest candidate is chosen once per
    claim, because it does not depend on the set, and then joined to every set listing
    the claim. Score text may carry blanks around the number; with ``strict`` any other
    malformed text of a chosen row fails the query. ``score_text`` is the chosen text.
    """
    from claimbench.functions.scores import parse_score_strict

    if batch_id:
        jobs = jobs.where(F.col("batch_id") == F.lit(batch_id))
    else:
        jobs = jobs.where(F.col("batch_id").isNotNull())
    claims = listed.select("claim_id").distinct()
    j = jobs.join(claims, "claim_id", "left_semi").select(F.col("id").alias("job_id"), "claim_id", "created_at", "batch_id")
    candidates = j.join(results.select("job_id", "essentiality_likelihood"), "job_id", "inner")
    latest = latest_per_key(candidates, ["claim_id"]).select("claim_id", "job_id", F.col("essentiality_likelihood").alias("score_text"))
    scored = listed.join(latest, "claim_id", "inner")
    score = parse_score_strict("score_text", "essentiality_likelihood") if strict else parse_score("score_text", allow_blanks=True)
    return scored.withColumn("essentiality_likelihood", score).withColumn("prediction", predict("essentiality_likelihood", threshold))
