"""Claims that build on other claims of their patent, read from the claims' wording.

A dependent claim names the claim it builds on ("The method of claim 4"). Numbers are read while
the claims are scanned, so texts are never shuffled. The way up to the root is followed by joining
the links known so far with themselves, which doubles their reach: a chain of 60 claims takes six joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbench.functions.scores import DEFAULT_THRESHOLD
from claimbench.operators.scoring import add_prediction
from claimbench.operators.selection import latest_per_key, result_candidates

#: The number after the word claim or claims; white space may be of any kind.
REFERENCE = r"(?iU)\bclaims?\s+([0-9]+)"


def referred_number(text: str | Column = "text") -> Column:
    """The first claim number that a text refers to; null if there is none."""
    return F.regexp_extract(text, REFERENCE, 1).try_cast("bigint")


def referring_claims(claims: DataFrame) -> DataFrame:
    """(claim_id, patent_id, refers_to) for every claim that builds on another.

    A reference counts if the claim isn't marked independent and its own number, if known, is higher.
    """
    numbered = claims.select(
        F.col("id").alias("claim_id"), "patent_id", F.col("number_in_patent").alias("number"), "is_independent", referred_number("text").alias("refers_to")
    )
    return numbered.where(
        F.col("refers_to").isNotNull() & ~F.coalesce("is_independent", F.lit(False)) & (F.col("number").isNull() | (F.col("refers_to") < F.col("number")))
    ).select("claim_id", "patent_id", "refers_to")


def claim_parents(claims: DataFrame) -> DataFrame:
    """(claim_id, parent_id) for every claim and claim of the same patent that it builds on.

    A number that was loaded twice gives two parents.
    """
    parents = claims.select(F.col("id").alias("parent_id"), "patent_id", F.col("number_in_patent").alias("refers_to"))
    return referring_claims(claims).join(parents, ["patent_id", "refers_to"]).select("claim_id", "parent_id")


def claim_ancestors(parents: DataFrame, folder: str) -> DataFrame:
    """(claim_id, ancestor_id) for every claim and each claim that it builds on, directly or not.

    Each round is written below ``folder``, so that a lost executor repeats one round at most.
    """
    spark, known, before = parents.sparkSession, parents.toDF("claim_id", "ancestor_id").distinct(), -1
    for step in range(64):
        known.write.parquet(f"{folder}/round-{step}")
        known = spark.read.schema("claim_id string, ancestor_id string").parquet(f"{folder}/round-{step}")
        n = known.count()
        if n == before:
            return known
        before = n
        further = known.toDF("via", "further")
        known = known.union(known.join(further, F.col("ancestor_id") == F.col("via")).select("claim_id", "further")).distinct()
    raise RuntimeError("claims refer to each other in a circle")


def inconsistent_claim_trees(claims: DataFrame, jobs: DataFrame, results: DataFrame, folder: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Claims predicted essential for a standard although a claim they build on is predicted not to be.

    n_ancestors counts all claims it builds on, n_scored those scored for the standard,
    n_not_essential those predicted 0; first_number is the lowest number among the latter.
    """
    latest = latest_per_key(result_candidates(jobs, results, non_null_standard=True), ["claim_id", "standard"])
    predictions = add_prediction(latest, threshold).select("claim_id", "standard", "prediction")
    predictions.write.parquet(f"{folder}/predictions")
    predictions = jobs.sparkSession.read.parquet(f"{folder}/predictions")

    ancestors = claim_ancestors(claim_parents(claims), f"{folder}/ancestors")
    numbers = claims.select(F.col("id").alias("claim_id"), "patent_id", F.col("number_in_patent").alias("claim_number"))
    above = predictions.join(numbers, "claim_id").select(F.col("claim_id").alias("ancestor_id"), "standard", "prediction", "claim_number")
    found = ancestors.join(above, "ancestor_id").groupBy("claim_id", "standard").agg(
        F.count("*").alias("n_scored"),
        F.count_if(F.col("prediction") == 0).alias("n_not_essential"),
        F.min(F.when(F.col("prediction") == 0, F.col("claim_number"))).alias("first_number"),
    )
    sizes = ancestors.groupBy("claim_id").agg(F.count("*").alias("n_ancestors"))
    essential = predictions.where("prediction = 1").select("claim_id", "standard")
    return found.where("n_not_essential > 0").join(essential, ["claim_id", "standard"]).join(sizes, "claim_id").join(numbers, "claim_id").select(
        "standard", "claim_id", "patent_id", "claim_number", "n_ancestors", "n_scored", "n_not_essential", "first_number"
    )
