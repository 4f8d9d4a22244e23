import datetime as dt
import os

from claimbench.operators.labels import merged_labels
from claimbench.operators.metrics import classification_metrics
from claimbench.operators.scoring import scored_claims
from claimbench.session import output_dir
from claimbench.sources.tables import load_tables
from claimbench.streaming.latest_scores import LatestScoreStore, run_latest_scores_stream

JOBS = "id string, claim_id string, project_patent_id string, batch_id string, created_at timestamp"
RESULTS = "job_id string, standard string, essentiality_likelihood string, essentiality_reasoning string, implementation_likelihood double, implementation_reasoning string"
LABELS = "claim_id string, standard string, expected_essentiality int"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_late_rows_replace_older_choices_and_replays_change_nothing(spark):
    jobs = spark.createDataFrame(
        [("j1", "c1", None, "b", dt.datetime(2026, 1, 1)), ("j2", "c1", None, "b", dt.datetime(2026, 2, 1)), ("j3", "c2", None, "b", None)], JOBS
    )
    results = spark.createDataFrame(
        [("j1", "S", "0.9", None, None, None), ("j2", "S", "0.1", None, None, None), ("j3", "S", "0.8", None, None, None)], RESULTS
    )
    labels = merged_labels(spark.createDataFrame([("c1", "S", 1), ("c2", "S", 0)], LABELS))
    store = LatestScoreStore(spark, output_dir(spark, "store-test"), labels=labels)
    # 1: an early job and a result whose job arrives later; 2: the late job and a newer job
    store.merge(jobs.where("id = 'j1'"), results.where("job_id in ('j1', 'j3')"), 1)
    assert _rows(store.latest().select("claim_id", "job_id")) == [("c1", "j1")]
    store.merge(jobs.where("id in ('j2', 'j3')"), results.where("job_id = 'j2'"), 2)
    assert _rows(store.latest().select("claim_id", "job_id")) == [("c1", "j2"), ("c2", "j3")]
    first = _rows(store.metrics())
    store.merge(jobs.where("id in ('j2', 'j3')"), results.where("job_id = 'j2'"), 2)
    store.merge(jobs.where("id in ('j2', 'j3')"), results.where("job_id = 'j2'"), 3)
    assert _rows(store.metrics()) == first
    m = store.metrics().first()
    assert (m["tp"], m["tn"], m["fp"], m["fn"]) == (0, 0, 1, 1)


def test_stream_equals_batch(spark, small_dir):
    t = load_tables(spark, small_dir)
    labels = merged_labels(t.claim_labels)
    store = LatestScoreStore(spark, output_dir(spark, "stream-test"), labels=labels)
    checkpoint = output_dir(spark, "stream-test-checkpoint")
    run_latest_scores_stream(spark, os.path.join(small_dir, "jobs.parquet"), os.path.join(small_dir, "job_results.parquet"), store, checkpoint)
    batch = classification_metrics(scored_claims(t.jobs, t.job_results, t.claim_labels), ["standard"])
    assert _rows(store.metrics()) == _rows(batch)
    version = store.committed_version()
    run_latest_scores_stream(spark, os.path.join(small_dir, "jobs.parquet"), os.path.join(small_dir, "job_results.parquet"), store, checkpoint)
    assert store.committed_version() == version


def test_stream_pairs_rows_across_micro_batches(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    t = load_tables(spark, small_dir)
    jobs_dir, results_dir = str(tmp_path / "jobs"), str(tmp_path / "results")
    # Jobs arrive in three files, newest first; results arrive in three files whose first
    # file holds the results of the jobs that come last.
    stamp = F.coalesce(F.unix_micros("created_at"), F.lit(0))
    cuts = t.jobs.select(F.percentile_approx(stamp, [0.33, 0.66], 1000).alias("q")).first()["q"]
    part = F.when(stamp < cuts[0], 2).when(stamp < cuts[1], 1).otherwise(0)
    jobs = t.jobs.withColumn("part", part)
    for i in range(3):
        jobs.where(F.col("part") == i).drop("part").coalesce(1).write.mode("overwrite").parquet(f"{jobs_dir}/part{i}")
    results = t.job_results.join(jobs.select(F.col("id").alias("job_id"), "part"), "job_id", "left")
    for i, p in enumerate([2, 1, 0]):
        results.where(F.coalesce(F.col("part"), F.lit(0)) == p).drop("part").coalesce(1).write.mode("overwrite").parquet(f"{results_dir}/part{i}")

    labels = merged_labels(t.claim_labels)
    store = LatestScoreStore(spark, output_dir(spark, "stream-split"), labels=labels, n_buckets=8)
    from claimbench.streaming.latest_scores import LATEST_COLUMNS

    def read_dir(d):
        return [f"{d}/part{i}" for i in range(3)]

    for i in range(3):
        new_jobs = spark.read.parquet(read_dir(jobs_dir)[i])
        new_results = spark.read.parquet(read_dir(results_dir)[i])
        store.merge(new_jobs, new_results, store.next_version())
    batch = classification_metrics(scored_claims(t.jobs, t.job_results, t.claim_labels), ["standard"])
    assert _rows(store.metrics()) == _rows(batch)
    full = LatestScoreStore(spark, output_dir(spark, "stream-full"), n_buckets=8)
    full.merge(t.jobs, t.job_results, 1)
    assert _rows(store.latest().select(*LATEST_COLUMNS)) == _rows(full.latest().select(*LATEST_COLUMNS))
    assert os.path.isdir(jobs_dir)


def test_rerunning_a_stream_job_gives_the_same_result(spark, small_dir):
    from claimbench.streaming.latest_scores import stream_latest_scores, stream_metrics_by_standard

    first = _rows(stream_metrics_by_standard(spark, small_dir))
    again = _rows(stream_metrics_by_standard(spark, small_dir))
    assert first == again and first
    assert _rows(stream_latest_scores(spark, small_dir)) == _rows(stream_latest_scores(spark, small_dir))


def test_stream_over_many_micro_batches_equals_batch(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    t = load_tables(spark, small_dir)
    jobs_dir, results_dir = str(tmp_path / "jobs"), str(tmp_path / "results")
    # Four job files and four result files; result file i holds the results of job file
    # 3 - i, so most results arrive before their jobs.
    jobs = t.jobs.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(4)))
    results = t.job_results.join(jobs.select(F.col("id").alias("job_id"), "part"), "job_id", "left").withColumn(
        "part", 3 - F.coalesce(F.col("part"), F.lit(0))
    )
    for i in range(4):
        jobs.where(F.col("part") == i).drop("part").coalesce(1).write.mode("overwrite").parquet(f"{jobs_dir}/p{i}")
        results.where(F.col("part") == i).drop("part").coalesce(1).write.mode("overwrite").parquet(f"{results_dir}/p{i}")
    labels = merged_labels(t.claim_labels)
    store = LatestScoreStore(spark, output_dir(spark, "stream-many"), labels=labels, n_buckets=8)
    checkpoint = output_dir(spark, "stream-many-checkpoint")
    flat_jobs, flat_results = str(tmp_path / "jobs_flat"), str(tmp_path / "results_flat")
    os.makedirs(flat_jobs)
    os.makedirs(flat_results)
    import glob
    import shutil

    for i in range(4):
        for k, src in ((flat_jobs, jobs_dir), (flat_results, results_dir)):
            for f in glob.glob(f"{src}/p{i}/*.parquet"):
                shutil.copy(f, f"{k}/p{i}.parquet")
    run_latest_scores_stream(spark, flat_jobs, flat_results, store, checkpoint, max_files_per_trigger=1)
    assert store.committed_version() >= 4
    batch = classification_metrics(scored_claims(t.jobs, t.job_results, t.claim_labels), ["standard"])
    assert _rows(store.metrics()) == _rows(batch)
