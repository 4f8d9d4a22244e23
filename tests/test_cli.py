import os

from claimbench.__main__ import jobs, main


def test_every_job_takes_spark_and_a_folder():
    found = jobs()
    assert {"evaluate_project", "metrics_by_standard", "stream_latest_scores", "learned_score_calibration"} <= set(found)
    assert all(f.__doc__ for f in found.values())


def test_cli_writes_a_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "metrics")
    assert main(["classification_metrics", small_dir, out]) == 0
    assert spark.read.parquet(out).count() == 1
    assert os.path.isdir(out)
