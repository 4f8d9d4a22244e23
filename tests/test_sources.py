import json
import os
from claimbench.sources.sheets import build_label_set, read_label_sheets, resolve_claim_ids
from claimbench.sources.tables import load_tables


def test_time_range_predicates_cover_every_row_once(spark, small_dir):
    from claimbench.sources.tables import scan_table, time_range_predicates

    preds = time_range_predicates("created_at", "2025-07-01T00:00:00", "2027-01-01T00:00:00", 5)
    assert len(preds) == 6
    jobs = scan_table(spark, small_dir, "jobs")
    jobs.createOrReplaceTempView("jobs_for_predicates")
    counts = [spark.sql(f"SELECT count(*) FROM jobs_for_predicates WHERE {p}").first()[0] for p in preds]
    assert sum(counts) == jobs.count()


def test_tables_with_a_custom_reader(spark, small_dir):
    from claimbench.plans.defaults import default_scope
    from claimbench.plans.evaluation import evaluate
    from claimbench.sources.tables import Tables, load_tables, scan_table

    reads = []

    def reader(name):
        reads.append(name)
        return scan_table(spark, small_dir, name)

    custom = Tables(spark, "custom", reader=reader)
    plain = load_tables(spark, small_dir)
    scope = default_scope(plain)
    assert sorted(map(tuple, evaluate(custom, scope).metrics.collect())) == sorted(map(tuple, evaluate(plain, scope).metrics.collect()))
    assert "jobs" in reads


def test_union_label_sheets_tags_and_keeps_repeats(spark):
    from claimbench.sources.sheets import union_label_sheets

    pos = spark.createDataFrame([("US1B1", 1), ("US1B1", 1)], "publication_number string, claim_number bigint")
    neg = spark.createDataFrame([("US2B1", None)], "publication_number string, claim_number bigint")
    rows = sorted(map(tuple, union_label_sheets(pos, neg).collect()), key=str)
    assert rows == [("TRUE NEGATIVES", "US2B1", None), ("TRUE POSITIVES", "US1B1", 1), ("TRUE POSITIVES", "US1B1", 1)]
