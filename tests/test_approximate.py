import bisect
import os

from pyspark.sql import functions as F

from claimbench.functions.scores import is_finite, parse_score
from claimbench.plans.evaluation import approx_job_stats_report, project_job_stats_report
from claimbench.plans.measurement import QUANTILES, approx_score_quantiles
from claimbench.sources.tables import load_tables


def test_sketch_counts_equal_exact_counts_on_small_sets(spark, data_root):
    for name in ("sf0.001", "odd"):
        path = os.path.join(data_root, name)
        exact = project_job_stats_report(spark, path).first()
        approx = approx_job_stats_report(spark, path).first()
        assert (approx["total_jobs"], approx["unique_patents"]) == (exact["total_jobs"], exact["unique_patents"])


def test_sketch_error_on_a_large_set(spark):
    n = 300_000
    df = spark.range(2 * n).select(F.concat(F.lit("k"), (F.col("id") % n).cast("string")).alias("k"))
    est = df.agg(F.hll_sketch_estimate(F.hll_sketch_agg("k", 16))).first()[0]
    assert abs(est - n) / n < 0.05


def test_quantiles_are_elements_within_one_percent_of_rank(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    got = approx_score_quantiles(spark, path).collect()
    t = load_tables(spark, path)
    scores = (
        t.job_results.where(F.col("standard").isNotNull())
        .select("standard", parse_score("essentiality_likelihood").alias("s"))
        .where(is_finite(F.col("s")))
        .collect()
    )
    by_std = {}
    for r in scores:
        by_std.setdefault(r["standard"], []).append(r["s"])
    assert {r["standard"] for r in got} == set(by_std)
    assert len(got) == len(by_std) * len(QUANTILES)
    for r in got:
        values = sorted(by_std[r["standard"]])
        n = len(values)
        assert r["n"] == n
        assert r["value"] in values
        low = bisect.bisect_left(values, r["value"]) + 1
        high = bisect.bisect_right(values, r["value"])
        target = r["q"] * n
        assert low - 0.01 * n - 1 <= target <= high + 0.01 * n + 1
