"""Typed job records and the check of their required fields.

A job record joins a job with its claim, the claim's patent and each of its result rows.
The same twelve columns and types come back whether or not any row qualifies. Records
that lack a required field are reported by name instead of failing a whole run, so a job
can stop or set them aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbench.schemas import JOB_RECORD, REQUIRED_JOB_FIELDS
from claimbench.sources.tables import Tables

#: Jobs of one claim that meet the claim's text in one task; a claim with more is dealt to several.
BLOCK_JOBS = 20_000


def job_records(t: Tables, jobs: DataFrame | None = None) -> DataFrame:
    """One record per (job, result row), and one with null result columns for a job
    without results. Jobs whose claim or patent is unknown give no record."""
    j = (jobs if jobs is not None else t.jobs).select(
        F.col("id").alias("job_uuid"), F.col("claim_id").alias("claim_uuid"), F.col("created_at").alias("job_created_at")
    )
    claims = t.patent_claims.select(
        F.col("id").alias("claim_uuid"),
        "patent_id",
        F.col("number_in_patent").alias("claim_number"),
        F.col("text").alias("claim_text"),
        "is_independent",
    )
    patents = t.patents.select(F.col("id").alias("patent_id"), "publication_number")
    results = t.job_results.select(
        F.col("job_id").alias("job_uuid"),
        "standard",
        "essentiality_likelihood",
        "essentiality_reasoning",
        "implementation_likelihood",
        "implementation_reasoning",
    )
    # A claim may hold a tenth of all jobs, whose texts would meet in one task. There are few such claims.
    counts = j.groupBy("claim_uuid").agg(F.ceil(F.count("*") / BLOCK_JOBS).cast("int").alias("blocks"))
    blocks, many = F.coalesce("blocks", F.lit(1)), F.broadcast(counts.where("blocks > 1"))
    told = j.join(results, "job_uuid", "left").join(many, "claim_uuid", "left").withColumn("block", F.pmod(F.xxhash64("job_uuid"), blocks).cast("int"))
    worded = claims.join(patents, "patent_id").join(many, "claim_uuid", "left").withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    # Each long text has met its small partner and is shuffled once more, to bring both together.
    joined = told.join(worded, ["claim_uuid", "block"])
    return joined.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in JOB_RECORD.fields])


def missing_fields(required: tuple[str, ...] = REQUIRED_JOB_FIELDS):
    """Names of the required fields that are null, in their fixed order."""
    return F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]), lambda x: x.isNotNull())


def invalid_job_records(records: DataFrame, required: tuple[str, ...] = REQUIRED_JOB_FIELDS) -> DataFrame:
    """job_uuid, claim_uuid and the list of missing required fields of each invalid record;
    empty text counts as present."""
    flagged = records.withColumn("missing", missing_fields(required))
    return flagged.where(F.size("missing") > 0).select("job_uuid", "claim_uuid", "missing")


def quarantine_job_records(records: DataFrame, path: str, required: tuple[str, ...] = REQUIRED_JOB_FIELDS) -> None:
    """Write all records with their missing fields below ``path``, in one pass: valid ones to the
    folder ``valid=true``, the others to ``valid=false``."""
    flagged = records.withColumn("missing", missing_fields(required))
    flagged.withColumn("valid", F.size("missing") == 0).write.partitionBy("valid").parquet(path)
