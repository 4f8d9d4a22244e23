"""Requests for a scoring run: labelled claims in their full wording, equal wordings asked once.

A dependent claim can't be judged without the claims it builds on, so their texts come before its
own. Whole wordings are put together once per claim, whatever number of standards it is labelled
for, and compared by digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbench.operators.claim_trees import claim_ancestors, claim_parents, referring_claims
from claimbench.session import stored

#: White space of any kind around a text.
AROUND = r"(?U)^\s+|\s+$"


def full_wordings(claims: DataFrame, folder: str) -> DataFrame:
    """(claim_id, wording) for all ``claims``: the texts of the claims it builds on, from the root down, then its own.

    Texts lose white space around them and are divided by line breaks. Of a number that was
    loaded twice, the claim with the lowest id is taken. The wording is null if one of the texts
    is null or blank or a claim referred to is missing.
    """
    # With one parent each, a claim's ancestors form a chain in which numbers only fall.
    parents = stored(claim_parents(claims).groupBy("claim_id").agg(F.min("parent_id").alias("parent_id")), f"{folder}/parents")
    missing = referring_claims(claims).select("claim_id").join(parents, "claim_id", "left_anti").withColumn("missing", F.lit(True))
    line = F.regexp_replace("text", AROUND, "")
    lines = claims.select(F.col("id").alias("claim_id"), F.col("number_in_patent").alias("number"), F.when(line != "", line).alias("line"))
    lines = lines.join(missing, "claim_id", "left").select(F.col("claim_id").alias("ancestor_id"), "number", F.when(F.col("missing").isNull(), F.col("line")).alias("line"))
    chains = claim_ancestors(parents, f"{folder}/ancestors").union(claims.select("id", "id"))
    part = F.struct((F.col("claim_id") == F.col("ancestor_id")).alias("own"), "number", "line")
    whole = chains.join(lines, "ancestor_id").groupBy("claim_id").agg(F.sort_array(F.collect_list(part)).alias("parts"), F.count_if(F.col("line").isNull()).alias("gaps"))
    return whole.select("claim_id", F.when(F.col("gaps") == 0, F.array_join("parts.line", "\n")).alias("wording"))


def scoring_requests(claims: DataFrame, labels: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Requests (standard, wording, claim_ids, n_claims), and the labelled claims set aside (standard, claim_id).

    ``labels`` has one row per claim_id and standard; ``claims`` includes the claims that labelled
    ones build on. Claims are set aside if their wording is incomplete. Working tables are written
    below ``folder``.
    """
    wordings = stored(full_wordings(claims, folder).withColumn("digest", F.sha2("wording", 256)), f"{folder}/wordings")
    labelled = labels.select("standard", "claim_id").join(wordings.select("claim_id", "digest"), "claim_id")
    asked = labelled.where("digest IS NOT NULL").groupBy("standard", "digest").agg(F.sort_array(F.collect_set("claim_id")).alias("claim_ids"))
    # Equal wordings are alike, so that of the first claim stands for all.
    first = wordings.select(F.col("claim_id").alias("first_id"), "wording")
    requests = asked.withColumn("first_id", F.col("claim_ids")[0]).join(first, "first_id")
    return requests.select("standard", "wording", "claim_ids", F.size("claim_ids").cast("long").alias("n_claims")), labelled.where("digest IS NULL").select("standard", "claim_id")
