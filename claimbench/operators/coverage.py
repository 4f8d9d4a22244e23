"""What evaluations cover: claims lost to each filter, and patents found essential."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbench.functions.scores import DEFAULT_THRESHOLD
from claimbench.operators.filters import benchmark_projects, instant
from claimbench.operators.labels import merged_labels
from claimbench.operators.scoring import add_prediction
from claimbench.operators.selection import latest_per_key, result_candidates
from claimbench.sources.tables import Tables


def benchmark_claims(t: Tables, organization: str, independent_only: bool, first_claim_only: bool) -> DataFrame:
    """(project_name, claim_id, eligible) for every usable benchmark name of an organization.

    Projects sharing a name are one. ``eligible`` tells whether the claim passes the flags.
    """
    names = benchmark_projects(t.projects, organization).select("name").distinct()
    named = t.projects.where(F.col("organization_id") == F.lit(organization)).join(names, "name", "left_semi")
    members = t.project_patents.join(named.select(F.col("id").alias("project_id"), F.col("name").alias("project_name")), "project_id")
    eligible = F.lit(True)
    if independent_only:
        eligible = eligible & F.coalesce("is_independent", F.lit(False))
    if first_claim_only:
        eligible = eligible & F.coalesce(F.col("number_in_patent") == 1, F.lit(False))
    claims = t.patent_claims.select(F.col("id").alias("claim_id"), "patent_id", eligible.alias("eligible"))
    claims = claims.join(t.patents.select(F.col("id").alias("patent_id")), "patent_id", "left_semi")
    pairs = members.select("project_name", "patent_id").distinct().join(claims, "patent_id")
    return pairs.groupBy("project_name", "claim_id").agg(F.max("eligible").alias("eligible"))


def evaluation_funnel(t: Tables, organization: str, start, end, independent_only: bool = True, first_claim_only: bool = False) -> DataFrame:
    """Per benchmark name and standard, the labelled claims left after each evaluation filter.

    Jobs are reduced to one row per claim and standard before they meet the projects, so a
    claim scored millions of times costs one row per map task.
    """
    in_period = F.coalesce(F.col("created_at").between(instant(start), instant(end)), F.lit(False))
    jobs = t.jobs.select(F.col("id").alias("job_id"), "claim_id", in_period.alias("in_period"))
    results = t.job_results.where(F.col("standard").isNotNull()).select("job_id", "standard")
    finished = jobs.join(results, "job_id").groupBy("claim_id", "standard").agg(F.max("in_period").alias("in_period"))
    with_job = t.jobs.select("claim_id").distinct().withColumn("with_job", F.lit(True))
    labelled = (
        merged_labels(t.claim_labels).select("claim_id", "standard")
        .join(with_job, "claim_id", "left")
        .join(finished.withColumn("finished", F.lit(True)), ["claim_id", "standard"], "left")
    )
    claims = benchmark_claims(t, organization, independent_only, first_claim_only)
    return claims.join(labelled, "claim_id").groupBy("project_name", "standard").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if("with_job").alias("with_job"),
        F.count_if("finished").alias("finished"),
        F.count_if("in_period").alias("in_period"),
        F.count_if(F.col("in_period") & F.col("eligible")).alias("evaluated"),
    )


def patent_essentiality(t: Tables, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per project, standard and patent: scored and essential claims, and the ground truth.

    Scores and labels are stacked, not joined, so that labels of unscored claims count too,
    and are summed per patent before they meet the project memberships.
    """
    keys = ["claim_id", "standard"]
    latest = latest_per_key(result_candidates(t.jobs, t.job_results, non_null_standard=True), keys)
    scores = add_prediction(latest, threshold).select(*keys, F.lit(1).alias("scored"), "prediction", "score")
    facts = scores.unionByName(merged_labels(t.claim_labels), allowMissingColumns=True)
    claims = t.patent_claims.where("patent_id IS NOT NULL").select(F.col("id").alias("claim_id"), "patent_id")
    per_patent = facts.join(claims, "claim_id").groupBy("patent_id", "standard").agg(
        F.count("scored").alias("n_scored"),
        F.sum("prediction").alias("n_essential"),
        F.max("score").alias("max_score"),
        F.max("label").alias("expected"),
    )
    sizes = claims.groupBy("patent_id").agg(F.count(F.lit(1)).alias("n_claims"))
    numbers = t.patents.groupBy(F.col("id").alias("patent_id")).agg(F.max("publication_number").alias("publication_number"))
    members = t.project_patents.where("project_id IS NOT NULL").select("project_id", "patent_id").distinct()
    patents = per_patent.where("n_scored > 0").join(sizes, "patent_id").join(numbers, "patent_id", "left")
    return members.join(patents, "patent_id").select(
        "project_id", "standard", "patent_id", "publication_number", "n_claims", "n_scored", "n_essential", "max_score", "expected"
    )
