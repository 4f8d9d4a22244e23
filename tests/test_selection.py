import datetime as dt

from pyspark.sql import functions as F

from claimbench.operators.filters import filter_batch, filter_created, filter_standard
from claimbench.operators.labels import label_conflicts, merge_label_sets
from claimbench.operators.selection import latest_job_per_claim, latest_per_key, limit_claims, pending_newer_jobs, result_candidates

JOBS = "id string, claim_id string, project_patent_id string, batch_id string, created_at timestamp"
RESULTS = "job_id string, standard string, essentiality_likelihood string, essentiality_reasoning string, implementation_likelihood double, implementation_reasoning string"


def ts(*a):
    return dt.datetime(*a)


def jobs_df(spark, rows):
    return spark.createDataFrame([(i, c, None, b, t) for i, c, b, t in rows], JOBS)


def results_df(spark, rows):
    return spark.createDataFrame([(j, s, e, None, None, None) for j, s, e in rows], RESULTS)


def test_period_end_date_means_midnight(spark):
    jobs = jobs_df(spark, [("j1", "c", None, ts(2026, 3, 1, 0, 0, 0)), ("j2", "c", None, ts(2026, 3, 1, 0, 0, 1)), ("j3", "c", None, None)])
    kept = [r["id"] for r in filter_created(jobs, dt.date(2026, 1, 1), dt.date(2026, 3, 1)).collect()]
    assert kept == ["j1"]


def test_latest_is_the_latest_matching_job(spark):
    jobs = jobs_df(spark, [("j1", "c", "A", ts(2026, 1, 1)), ("j2", "c", "B", ts(2026, 2, 1))])
    results = results_df(spark, [("j1", "S", "0.9"), ("j2", "S", "0.1")])
    latest = latest_job_per_claim(filter_batch(jobs, "A"), results, "S").collect()
    assert [r["job_id"] for r in latest] == ["j1"]


def test_ties_go_to_the_greatest_job_id_then_text(spark):
    jobs = jobs_df(spark, [("j1", "c", None, ts(2026, 1, 1)), ("j2", "c", None, ts(2026, 1, 1)), ("k1", "d", None, ts(2026, 1, 1))])
    results = results_df(spark, [("j1", "S", "0.9"), ("j2", "S", "0.1"), ("k1", "S", None), ("k1", "S", "0.2"), ("k1", "S", "0.15")])
    got = {r["claim_id"]: (r["job_id"], r["essentiality_likelihood"]) for r in latest_job_per_claim(jobs, results, "S").collect()}
    assert got == {"c": ("j2", "0.1"), "d": ("k1", "0.2")}


def test_null_creation_time_counts_as_latest(spark):
    jobs = jobs_df(spark, [("j1", "c", None, None), ("j2", "c", None, ts(2026, 1, 1))])
    results = results_df(spark, [("j1", "S", "0.9"), ("j2", "S", "0.1")])
    assert [r["job_id"] for r in latest_job_per_claim(jobs, results, "S").collect()] == ["j1"]
    in_period = filter_created(jobs, dt.date(2025, 1, 1), dt.date(2027, 1, 1))
    assert [r["job_id"] for r in latest_job_per_claim(in_period, results, "S").collect()] == ["j2"]


def test_unfinished_newer_job_does_not_hide_a_finished_one(spark):
    jobs = jobs_df(spark, [("old", "c", None, ts(2026, 1, 1)), ("new", "c", None, ts(2026, 2, 1))])
    results = results_df(spark, [("old", "S", "0.9")])
    assert [r["job_id"] for r in latest_job_per_claim(jobs, results, "S").collect()] == ["old"]
    pending = pending_newer_jobs(jobs, results).collect()
    assert [(r["claim_id"], r["newest_job_id"], r["used_job_id"]) for r in pending] == [("c", "new", "old")]


def test_latest_choice_is_idempotent_and_ignores_repeats(spark):
    jobs = jobs_df(spark, [(f"j{i}", f"c{i % 3}", None, ts(2026, 1, 1 + i)) for i in range(12)])
    results = results_df(spark, [(f"j{i}", "S", f"0.{i}") for i in range(12)] * 2)
    once = latest_per_key(result_candidates(jobs, results, "S"))
    twice = latest_per_key(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == 3


def test_standard_filter(spark):
    results = results_df(spark, [("j1", "S", "0.9"), ("j2", None, "0.1"), ("j3", "T", "0.1")])
    assert filter_standard(results, "").count() == 3
    assert filter_standard(results, None).count() == 3
    assert [r["job_id"] for r in filter_standard(results, "S").collect()] == ["j1"]


def test_limit_claims_matches_sorting(spark):
    ids = [f"{i:04x}-{(i * 7919) % 65536:04x}" for i in range(500)] + ["Z", "a", "été"]
    df = spark.createDataFrame([(c,) for c in ids], "claim_id string").repartition(7)
    for n in (0, 1, 37, 503, 1000):
        got = sorted(r["claim_id"] for r in limit_claims(df, n).collect())
        expected = sorted(ids, key=lambda s: s.encode("utf-8"))
        expected = expected if n <= 0 else expected[:n]
        assert got == sorted(expected)


def test_label_merge_and_conflicts(spark):
    # Made-up label rows: claim c is labelled 1, 1 and 0; d has 2 and null; e is clean.
    rows = [("c", "S", 1), ("c", "S", 1), ("c", "S", 0), ("d", "S", 2), ("d", "S", None), ("e", "S", 0), ("f", None, 1)]
    labels = spark.createDataFrame(rows, "claim_id string, standard string, expected_essentiality int")
    merged = {r["claim_id"]: (r["label"], r["n_rows"], r["conflicting"]) for r in merge_label_sets(labels).collect()}
    assert merged == {"c": (1, 3, True), "e": (0, 1, False)}
    conflicts = {r["claim_id"]: (r["n_rows"], r["n_positive"], r["n_negative"], r["n_other"]) for r in label_conflicts(labels).collect()}
    assert conflicts == {"c": (3, 2, 1, 0), "d": (2, 0, 0, 2)}
    assert F is not None


def test_periods_and_months_do_not_depend_on_the_session_time_zone(spark, small_dir):
    from claimbench.plans import measurement, selection

    def snapshot():
        period = selection.jobs_in_period(spark, small_dir).select(F.unix_micros("created_at").alias("u"), "id")
        return sorted(map(tuple, period.collect())), sorted(map(tuple, measurement.metrics_by_month(spark, small_dir).collect()))

    before = snapshot()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        assert snapshot() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
