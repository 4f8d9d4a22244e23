"""Physical plan checks: the evaluation stays in the JVM and the latest-job choice is
limited before its shuffle."""

from claimbench.operators.selection import latest_job_per_claim
from claimbench.plans.defaults import default_scope
from claimbench.plans.evaluation import evaluate
from claimbench.sources.tables import load_tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_choice_limits_groups_before_the_shuffle(spark, small_dir):
    t = load_tables(spark, small_dir)
    df = latest_job_per_claim(t.jobs, t.job_results, "WLAN-AX")
    df.collect()
    text = plan_text(df)
    assert "WindowGroupLimit" in text


def test_evaluation_has_no_python_evaluation_and_prunes_columns(spark, small_dir):
    t = load_tables(spark, small_dir)
    ev = evaluate(t, default_scope(t))
    ev.metrics.collect()
    text = plan_text(ev.metrics)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "essentiality_reasoning" not in text
    assert "PushedFilters" in text


def test_hot_claim_is_limited_before_the_shuffle_and_scored_exactly(spark, tmp_path):
    import duckdb
    from pyspark.sql import functions as F

    from claimbench.operators.metrics import classification_metrics
    from claimbench.operators.scoring import scored_claims

    # Made-up scoring history: claim "hot" holds a third of 150,000 jobs.
    n = 150_000
    jobs = spark.range(n).select(
        F.concat(F.lit("j"), F.col("id").cast("string")).alias("id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("c"), (F.col("id") % 5000).cast("string"))).alias("claim_id"),
        F.lit(None).cast("string").alias("project_patent_id"),
        F.lit("b").alias("batch_id"),
        F.timestamp_micros(F.lit(1_750_000_000_000_000) + (F.col("id") * 7919) % 1_000_000 * 1000).alias("created_at"),
    )
    results = spark.range(n).select(
        F.concat(F.lit("j"), F.col("id").cast("string")).alias("job_id"),
        F.lit("S").alias("standard"),
        F.format_number((F.col("id") * 37 % 100) / 100.0, 2).alias("essentiality_likelihood"),
        F.lit(None).cast("string").alias("essentiality_reasoning"),
        F.lit(None).cast("double").alias("implementation_likelihood"),
        F.lit(None).cast("string").alias("implementation_reasoning"),
    )
    labels = spark.range(5001).select(
        F.when(F.col("id") == 5000, F.lit("hot")).otherwise(F.concat(F.lit("c"), F.col("id").cast("string"))).alias("claim_id"),
        F.lit("S").alias("standard"),
        (F.col("id") % 2).cast("int").alias("expected_essentiality"),
    )
    root = str(tmp_path)
    for name, df in (("jobs", jobs), ("job_results", results), ("claim_labels", labels)):
        df.write.mode("overwrite").parquet(f"{root}/{name}")
    jobs, results, labels = (spark.read.parquet(f"{root}/{x}") for x in ("jobs", "job_results", "claim_labels"))

    scored = scored_claims(jobs, results, labels, "S")
    got = classification_metrics(scored).first()
    scored.collect()
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("jobs", "job_results", "claim_labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}/*.parquet')")
    tp, tn, fp, fn = con.execute("""
        WITH latest AS (
          SELECT j.claim_id, r.essentiality_likelihood AS e FROM jobs j JOIN job_results r ON r.job_id = j.id
          QUALIFY row_number() OVER (PARTITION BY j.claim_id ORDER BY j.created_at DESC NULLS FIRST, j.id DESC, r.essentiality_likelihood DESC NULLS LAST) = 1),
        lab AS (SELECT claim_id, max(expected_essentiality) AS label FROM claim_labels GROUP BY claim_id),
        s AS (SELECT label, CASE WHEN CAST(e AS DOUBLE) > 0.7 THEN 1 ELSE 0 END AS p FROM latest JOIN lab USING (claim_id))
        SELECT count(*) FILTER (WHERE label = 1 AND p = 1), count(*) FILTER (WHERE label = 0 AND p = 0),
               count(*) FILTER (WHERE label = 0 AND p = 1), count(*) FILTER (WHERE label = 1 AND p = 0) FROM s""").fetchone()
    assert (got["tp"], got["tn"], got["fp"], got["fn"]) == (tp, tn, fp, fn)
    assert got["total_records"] == 5001


def test_long_texts_stay_out_of_shuffles(spark, small_dir):
    from claimbench.plans import review

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flags = review.flag_missing_reasoning(spark, small_dir)
        plan = flags._jdf.queryExecution().optimizedPlan().toString()
        aggregates = [line for line in plan.splitlines() if "Aggregate" in line and "_present" in line]
        assert aggregates and "BatchEvalPython" not in plan
        page = plan_text(review.inspect_outcome(spark, small_dir))
        assert "EqualTo(job_id" in page or "In(job_id" in page
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sketches_need_no_distinct(spark, small_dir):
    from claimbench.plans.evaluation import approx_job_stats_report

    plan = approx_job_stats_report(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1 and "Distinct" not in plan
