"""A persistent table of each claim's latest finished score per standard, kept current as
jobs and results arrive, and the per-standard metrics that follow from it.

Jobs and results arrive on separate streams, in any order: a result may come before its
job or long after it, and jobs come out of creation order. A stream-stream join pairs them;
rows still waiting for a partner are its state, which Spark keeps beside the checkpoint. Which
job is the latest can change with every late row, so each micro-batch of pairs is merged with
``foreachBatch`` into a store that keeps

- ``candidates/v=<v>``: the best new row per claim and standard of merge ``v``;
- ``latest/v=<v>/bucket=<b>``: the buckets of the latest-score table that merge ``v``
  rewrote, and ``index/v=<v>``: which version holds each bucket after merge ``v``;
- ``counts/v=<v>``: tp/tn/fp/fn per standard after merge ``v``, when labels are given;
- ``layout``: the number of buckets, fixed by the first merge;
- ``commits/v=<v>``: written last; a version exists once its commit marker does.

A merge combines the best new candidate per (claim, standard) with the previous version.
Metrics are revised by the difference between each changed key's old and new outcome, so a
newer job replaces its claim's contribution instead of adding to it.

Deliveries can be merged without a stream too. If jobs and their results may come in different
deliveries, ``merge`` also keeps the narrow columns of every row in ``jobs/batch=<v>`` and
``results/batch=<v>``, partitioned by a hash of the job id, to pair late partners;
``merge_scores`` takes rows that are paired already and needs no such history.

Every write of version ``v`` overwrites that version's own folders and reads only older
versions, so replaying a micro-batch after a failure (the stream checkpoint replays the
same files under the same batch id) gives the same result, and merging the same delivery
twice changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbench.functions.scores import DEFAULT_THRESHOLD
from claimbench.operators.labels import merged_labels
from claimbench.operators.metrics import metrics_from_counts
from claimbench.operators.scoring import add_prediction
from claimbench.operators.selection import latest_per_key
from claimbench.schemas import JOB_RESULTS, JOBS
from claimbench.session import local_path, output_dir
from claimbench.sources.tables import load_tables, table_path

KEYS = ["claim_id", "standard"]
LATEST_COLUMNS = ["claim_id", "standard", "job_id", "created_at", "batch_id", "essentiality_likelihood"]
LATEST_SCHEMA = "claim_id string, standard string, job_id string, created_at timestamp, batch_id string, essentiality_likelihood string"
SEEN_JOBS_SCHEMA = "job_id string, claim_id string, created_at timestamp, batch_id string"
SEEN_RESULTS_SCHEMA = "job_id string, standard string, essentiality_likelihood string"
COUNTS_SCHEMA = "standard string, tp bigint, tn bigint, fp bigint, fn bigint"


class LatestScoreStore:
    """Versioned latest-score table below ``path`` (a shared folder).

    The table is split into ``n_buckets`` buckets by a hash of the claim id. A merge
    rewrites only the buckets its new candidates fall in, under ``latest/v=<v>``, and
    ``index/v=<v>`` records for every bucket the version holding its current rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        labels: DataFrame | None = None,
        threshold: float = DEFAULT_THRESHOLD,
        n_buckets: int = 32,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.labels = labels
        self.threshold = threshold
        # A table that exists keeps the number of buckets it was made with.
        stored = self._read("layout", "n_buckets int").first()
        self.n_buckets = stored["n_buckets"] if stored else n_buckets

    def _read(self, folder: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{folder}")
        except Exception as exc:  # a folder that was never written reads as empty
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(F.col(key)), F.lit(self.n_buckets)).cast("int")

    def committed_version(self, below: int | None = None) -> int:
        """The newest committed version (0 when none), optionally below a version."""
        commits = self._read("commits", "version long")
        if below is not None:
            commits = commits.where(F.col("version") < below)
        row = commits.agg(F.max("version").alias("v")).first()
        return int(row["v"]) if row and row["v"] is not None else 0

    def next_version(self) -> int:
        return self.committed_version() + 1

    def _index(self, version: int) -> dict[int, int]:
        """bucket -> version holding its rows, as of ``version`` (at most n_buckets rows)."""
        if version == 0:
            return {}
        rows = self.spark.read.schema("bucket int, holder long").parquet(f"{self.path}/index/v={version}").collect()
        return {r["bucket"]: r["holder"] for r in rows}

    def _bucket_rows(self, index: dict[int, int], buckets=None) -> DataFrame:
        wanted = sorted(index if buckets is None else [b for b in buckets if b in index])
        if not wanted:
            return self.spark.createDataFrame([], LATEST_SCHEMA)
        paths = [f"{self.path}/latest/v={index[b]}/bucket={b}" for b in wanted]
        return self.spark.read.schema(LATEST_SCHEMA).parquet(*paths)

    def _seen(self, kind: str, schema: str, upto: int, buckets: list[int]) -> DataFrame:
        rows = self._read(kind, f"{schema}, batch long, job_bucket int")
        return rows.where((F.col("batch") <= upto) & F.col("job_bucket").isin(buckets)).drop("batch", "job_bucket")

    def latest(self, version: int | None = None) -> DataFrame:
        v = self.committed_version() if version is None else version
        return self._bucket_rows(self._index(v))

    def counts(self, version: int | None = None) -> DataFrame:
        v = self.committed_version() if version is None else version
        if v == 0:
            return self.spark.createDataFrame([], COUNTS_SCHEMA)
        return self.spark.read.schema(COUNTS_SCHEMA).parquet(f"{self.path}/counts/v={v}")

    def metrics(self, version: int | None = None) -> DataFrame:
        return metrics_from_counts(self.counts(version), ["standard"])

    def _outcomes(self, rows: DataFrame, sign: int) -> DataFrame:
        scored = add_prediction(rows.join(self.labels, KEYS, "inner"), self.threshold)
        label, pred = F.col("label"), F.col("prediction")

        def cell(cond):
            return (cond.cast("bigint") * F.lit(sign)).alias

        return scored.select(
            "standard",
            cell((label == 1) & (pred == 1))("tp"),
            cell((label == 0) & (pred == 0))("tn"),
            cell((label == 0) & (pred == 1))("fp"),
            cell((label == 1) & (pred == 0))("fn"),
        )

    def merge(self, new_jobs: DataFrame, new_results: DataFrame, version: int) -> None:
        """Merge one delivery as ``version``; jobs have the job schema (or ``job_id``),
        results the result schema. Writes for ``version`` overwrite only that version's
        folders, and everything read comes from older versions, so a repeat is harmless.
        Rows are paired with those of earlier deliveries, of which only the history buckets are
        read that the new rows fall in."""
        jobs = new_jobs.select(
            F.col("job_id") if "job_id" in new_jobs.columns else F.col("id").alias("job_id"), "claim_id", "created_at", "batch_id"
        )
        results = new_results.select("job_id", "standard", "essentiality_likelihood")
        for rows, kind in ((jobs, "jobs"), (results, "results")):
            bucketed = rows.withColumn("job_bucket", self._bucket("job_id"))
            bucketed.repartition("job_bucket").write.mode("overwrite").partitionBy("job_bucket").parquet(
                f"{self.path}/{kind}/batch={version}"
            )

        new_j = self._read(f"jobs/batch={version}", f"{SEEN_JOBS_SCHEMA}, job_bucket int").drop("job_bucket")
        new_r = self._read(f"results/batch={version}", f"{SEEN_RESULTS_SCHEMA}, job_bucket int").drop("job_bucket")
        new_r = new_r.where(F.col("standard").isNotNull())
        # History buckets the new rows fall in, from one small action (at most 2 x n_buckets rows).
        buckets = (
            new_j.select(F.lit("job").alias("kind"), self._bucket("job_id").alias("b"))
            .unionByName(new_r.select(F.lit("result").alias("kind"), self._bucket("job_id").alias("b")))
            .distinct()
            .collect()
        )
        job_buckets = [r["b"] for r in buckets if r["kind"] == "job"]
        result_buckets = [r["b"] for r in buckets if r["kind"] == "result"]
        all_r = self._seen("results", SEEN_RESULTS_SCHEMA, version, job_buckets).where(F.col("standard").isNotNull())
        all_j = self._seen("jobs", SEEN_JOBS_SCHEMA, version, result_buckets)
        self.merge_scores(new_j.join(all_r, "job_id").unionByName(all_j.join(new_r, "job_id")), version)

    def merge_scores(self, scores: DataFrame, version: int) -> None:
        """Merge jobs with their results (the columns of the table) as ``version``; a repeat is harmless."""
        prev_version = self.committed_version(below=version)
        if not prev_version:
            self.spark.createDataFrame([(self.n_buckets,)], "n_buckets int").write.mode("overwrite").parquet(f"{self.path}/layout")
        # Written, as a micro-batch must be computed only once.
        candidates = f"{self.path}/candidates/v={version}"
        latest_per_key(scores, KEYS).select(*LATEST_COLUMNS).write.mode("overwrite").parquet(candidates)
        best_new = self.spark.read.schema(LATEST_SCHEMA).parquet(candidates).withColumn("bucket", self._bucket("claim_id"))
        touched_buckets = sorted(r[0] for r in best_new.select("bucket").distinct().collect())
        prev_index = self._index(prev_version) if prev_version else {}
        prev_rows = self._bucket_rows(prev_index, touched_buckets).withColumn("bucket", self._bucket("claim_id"))
        # Clustering by bucket first lets the window reuse that partitioning and each
        # bucket be written by one task as one file.
        merged = latest_per_key(prev_rows.unionByName(best_new).repartition("bucket"), ["bucket", *KEYS]).select(*LATEST_COLUMNS, "bucket")
        merged.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/latest/v={version}")

        index = {**prev_index, **{b: version for b in touched_buckets}}
        self.spark.createDataFrame(sorted(index.items()), "bucket int, holder long").coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/index/v={version}"
        )

        if self.labels is not None:
            touched = best_new.select(*KEYS).distinct()
            current = self._bucket_rows(index, touched_buckets).join(touched, KEYS, "left_semi")
            before = prev_rows.drop("bucket").join(touched, KEYS, "left_semi")
            delta = self._outcomes(current, 1).unionByName(self._outcomes(before, -1))
            counts = (
                self.counts(prev_version)
                .unionByName(delta)
                .groupBy("standard")
                .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("tp", "tn", "fp", "fn")])
            )
            counts.write.mode("overwrite").parquet(f"{self.path}/counts/v={version}")

        self.spark.createDataFrame([(version,)], "version long").write.mode("overwrite").parquet(f"{self.path}/commits/v={version}")


def scored_jobs(jobs: DataFrame, results: DataFrame) -> DataFrame:
    """Every job with each of its results that names a standard, as columns of the latest-score table.

    Both may be streams; then either side waits for the other.
    """
    named = results.where("standard IS NOT NULL").select(F.col("job_id").alias("result_of"), "standard", "essentiality_likelihood")
    return jobs.join(named, F.col("id") == F.col("result_of")).select("claim_id", "standard", F.col("id").alias("job_id"), "created_at", "batch_id", "essentiality_likelihood")


def run_latest_scores_stream(
    spark: SparkSession,
    jobs_path: str,
    results_path: str,
    store: LatestScoreStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Read jobs and results as file streams and merge every micro-batch into ``store``,
    until all available input is processed. Progress is checkpointed, so a restart
    resumes without losing or double-counting rows."""
    jobs = stream_reader(spark, jobs_path, JOBS, max_files_per_trigger)
    results = stream_reader(spark, results_path, JOB_RESULTS, max_files_per_trigger)
    pairs = scored_jobs(jobs, results).writeStream.foreachBatch(lambda batch, number: store.merge_scores(batch, number + 1))
    query = pairs.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_reader(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None):
    """A file-stream reader of one table. A table stored as a single Parquet file is
    streamed from its folder with a file-name filter, since file streams watch folders."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = local_path(path)
    if os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)


def _stream_source(source_dir: str, name: str) -> str:
    return table_path(source_dir, name)


def _work_dirs(spark: SparkSession, kind: str, work_dir: str | None) -> tuple[str, str]:
    folder = work_dir.rstrip("/") if work_dir else output_dir(spark, kind)
    return f"{folder}/store", f"{folder}/checkpoint"


def stream_latest_scores(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the jobs and results tables into a latest-score store; return its table.

    A stream resumes only from a ``work_dir`` that the caller names; without one it starts
    from an empty store, so replaced source tables leave nothing behind."""
    store_path, checkpoint = _work_dirs(spark, "latest-scores", work_dir)
    store = LatestScoreStore(spark, store_path)
    run_latest_scores_stream(spark, _stream_source(source_dir, "jobs"), _stream_source(source_dir, "job_results"), store, checkpoint)
    return store.latest()


def stream_metrics_by_standard(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream jobs and results against the static label table; return the current
    per-standard metrics, revised as newer jobs replace older ones."""
    labels = merged_labels(load_tables(spark, source_dir).claim_labels)
    store_path, checkpoint = _work_dirs(spark, "latest-scores-with-metrics", work_dir)
    store = LatestScoreStore(spark, store_path, labels=labels)
    run_latest_scores_stream(spark, _stream_source(source_dir, "jobs"), _stream_source(source_dir, "job_results"), store, checkpoint)
    return store.metrics()


# --- reference SQL ------------------------------------------------------------------

# What the latest-score table holds once every job and result has been merged.
LATEST_SCORES_SQL = """
SELECT j.claim_id, r.standard, j.id AS job_id, j.created_at, j.batch_id, r.essentiality_likelihood
FROM jobs j JOIN job_results r ON r.job_id = j.id
WHERE r.standard IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY j.claim_id, r.standard
                           ORDER BY j.created_at DESC NULLS FIRST, j.id DESC, r.essentiality_likelihood DESC NULLS LAST) = 1"""
