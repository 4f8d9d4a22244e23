"""Joins that walk from a project to its claims, jobs and results.

Membership tests are semi-joins, so repeated memberships or same-named projects never
duplicate a claim, and the small side is chosen at run time: with adaptive execution a
side that turns out small is broadcast, a large one is shuffled on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbench.operators.filters import scope_project
from claimbench.sources.tables import Tables


def project_memberships(t: Tables, organization: str, name: str) -> DataFrame:
    """project_patents rows of the projects named exactly ``name`` in ``organization``."""
    projects = scope_project(t.projects, organization, name).select(F.col("id").alias("project_id"))
    return t.project_patents.join(projects, "project_id", "left_semi")


def benchmark_memberships(t: Tables, organization: str) -> DataFrame:
    """Memberships of all usable benchmarks of an organization: membership_id, project_id, patent_id, project_name.

    Projects that share a benchmark's name belong to it.
    """
    own = t.projects.where(F.col("organization_id") == F.lit(organization))
    names = own.where(F.coalesce("is_benchmark", F.lit(False)) & F.col("name").isNotNull() & (F.col("name") != "")).select(F.col("name").alias("project_name")).distinct()
    named = own.join(names, F.col("name") == F.col("project_name")).select(F.col("id").alias("project_id"), "project_name")
    return t.project_patents.join(named, "project_id").select(F.col("id").alias("membership_id"), "project_id", "patent_id", "project_name")


def project_claim_rows(t: Tables, organization: str, name: str) -> DataFrame:
    """patent_claims rows whose patent is a member of the project (patents not consulted)."""
    members = project_memberships(t, organization, name).select(F.col("patent_id"))
    return t.patent_claims.join(members, "patent_id", "left_semi")


def project_claims(t: Tables, organization: str, name: str, with_text: bool = False) -> DataFrame:
    """Claims of a project's patents with the patent's publication number.

    One row per (claim row, patents row) pair: claim_id, patent_id, publication_number,
    number_in_patent, is_independent (and text when asked).
    """
    claims = project_claim_rows(t, organization, name)
    patents = t.patents.select(F.col("id").alias("patent_id"), "publication_number")
    cols = [
        F.col("id").alias("claim_id"),
        "patent_id",
        "publication_number",
        "number_in_patent",
        "is_independent",
    ]
    if with_text:
        cols.append("text")
    return claims.join(patents, "patent_id", "inner").select(*cols)


def claim_jobs(t: Tables, organization: str, name: str) -> DataFrame:
    """Every job on a project's claims, whichever project (or none) launched it."""
    claims = project_claims(t, organization, name).select("claim_id")
    return t.jobs.join(claims, "claim_id", "left_semi").select(
        F.col("id").alias("job_id"), "claim_id", "project_patent_id", "batch_id", "created_at"
    )


_JOB_RESULT_COLUMNS = ("job_id", "claim_id", "batch_id", "created_at", "standard", "essentiality_likelihood", "implementation_likelihood")


def jobs_with_results(jobs: DataFrame, results: DataFrame) -> DataFrame:
    """Jobs with each of their result rows; a job without results keeps one row of nulls."""
    j = jobs.select(F.col("id").alias("job_id"), "claim_id", "batch_id", "created_at")
    r = results.select("job_id", "standard", "essentiality_likelihood", "implementation_likelihood")
    return j.join(r, "job_id", "left").select(*_JOB_RESULT_COLUMNS)


def completed_jobs(jobs: DataFrame, results: DataFrame) -> DataFrame:
    """Jobs that have at least one result row, once per (job, result row) pair."""
    j = jobs.select(F.col("id").alias("job_id"), "claim_id", "batch_id", "created_at")
    r = results.select("job_id", "standard", "essentiality_likelihood", "implementation_likelihood")
    return j.join(r, "job_id", "inner").select(*_JOB_RESULT_COLUMNS)


def project_results(t: Tables, organization: str, name: str) -> DataFrame:
    """Results of the jobs a project launched through its own memberships."""
    members = project_memberships(t, organization, name).select(F.col("id").alias("project_patent_id"))
    jobs = t.jobs.join(members, "project_patent_id", "left_semi").select(
        F.col("id").alias("job_id"), "claim_id", "created_at"
    )
    results = t.job_results.select("job_id", "standard", "essentiality_likelihood")
    return jobs.join(results, "job_id", "inner").select("job_id", "claim_id", "created_at", "standard", "essentiality_likelihood")


def project_standards(t: Tables, organization: str, name: str) -> DataFrame:
    """Distinct standards among the project's results, ascending with null last.

    Jobs are first cut to the project's memberships (a map-side semi-join when the
    memberships are small), so one project's standards never cost a pass over all results.
    """
    return (
        project_results(t, organization, name)
        .select("standard")
        .distinct()
        .orderBy(F.col("standard").asc_nulls_last())
    )
