import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from claimbench.operators.inspection import number_outcomes
from claimbench.operators.ranking import hash_bucket, leading_bytes_bucket, number_rows
from claimbench.operators.sampling import balance_classes, sample_labels


def random_ids(n, seed=7):
    rnd = random.Random(seed)
    return [f"{rnd.getrandbits(64):016x}-{i}" for i in range(n)]


def test_bucketed_numbering_equals_one_ordered_window(spark):
    ids = random_ids(3000)
    rows = [(c, ["FP", "FN", "TP", "TN"][i % 4]) for i, c in enumerate(ids)]
    df = spark.createDataFrame(rows, "claim_id string, outcome string").repartition(9)
    got = {r["claim_id"]: (r["position"], r["n_in_outcome"]) for r in number_outcomes(df).collect()}
    w = Window.partitionBy("outcome").orderBy("claim_id")
    brute = df.select("claim_id", F.row_number().over(w).alias("p"), F.count("*").over(Window.partitionBy("outcome")).alias("n"))
    assert got == {r["claim_id"]: (r["p"], r["n"]) for r in brute.collect()}


def test_numbering_by_hash_bucket_with_limit(spark):
    df = spark.createDataFrame([(i,) for i in range(2000)], "k long").withColumn("h", F.xxhash64("k"))
    numbered = number_rows(df, [F.col("h"), F.col("k")], hash_bucket("h", 6), position="pos", limit=150)
    expected = sorted(df.collect(), key=lambda r: (r["h"], r["k"]))[:150]
    assert sorted(r["k"] for r in numbered.collect()) == sorted(r["k"] for r in expected)


def test_leading_bytes_bucket_is_monotone(spark):
    words = ["", "a", "a\u0000", "ab", "b", "é", "zz", "A"]
    df = spark.createDataFrame([(w,) for w in words], "w string").select("w", leading_bytes_bucket("w", 2).alias("b"))
    pairs = sorted(((r["w"].encode("utf-8"), r["b"]) for r in df.collect()))
    buckets = [b for _, b in pairs]
    assert buckets == sorted(buckets)


def labels_df(spark, n_pos, n_neg, parts=5):
    rows = [(f"p{i}", 1) for i in range(n_pos)] + [(f"n{i}", 0) for i in range(n_neg)]
    return spark.createDataFrame(rows, "claim_id string, label int").repartition(parts)


def test_sample_is_exact_reproducible_and_a_subset(spark):
    labels = labels_df(spark, 400, 300)
    a = sorted(r["claim_id"] for r in sample_labels(labels, 123, seed=5).collect())
    b = sorted(r["claim_id"] for r in sample_labels(labels.repartition(3), 123, seed=5).collect())
    c = sorted(r["claim_id"] for r in sample_labels(labels, 123, seed=6).collect())
    assert len(a) == 123 and len(set(a)) == 123
    assert a == b
    assert a != c
    assert set(a) <= {r["claim_id"] for r in labels.collect()}
    assert sample_labels(labels, 0).count() == 700
    assert sample_labels(labels, 5000).count() == 700


def test_balance_keeps_the_smaller_class_size(spark):
    labels = labels_df(spark, 5, 2)
    got = balance_classes(labels, seed=1).collect()
    per = {}
    for r in got:
        per[r["label"]] = per.get(r["label"], 0) + 1
    assert per == {1: 2, 0: 2}
    assert {r["claim_id"] for r in got if r["label"] == 0} == {"n0", "n1"}
    again = balance_classes(labels.repartition(2), seed=1).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))


def test_balance_with_an_empty_class_keeps_nothing(spark):
    assert balance_classes(labels_df(spark, 5, 0), seed=1).count() == 0


def test_large_balance_is_exact(spark):
    labels = labels_df(spark, 5000, 1234, parts=8)
    got = balance_classes(labels, seed=3)
    per = {r["label"]: r["count"] for r in got.groupBy("label").count().collect()}
    assert per == {1: 1234, 0: 1234}


def test_running_sums_equal_one_ordered_window(spark):
    from claimbench.operators.ranking import double_bucket, running_sums

    rnd = random.Random(3)
    values = [rnd.uniform(-5, 5) for _ in range(1500)] + [float("inf"), float("-inf"), float("nan"), 0.0, 85.0]
    rows = [(g, v, rnd.randint(0, 3)) for g in ("A", "B") for v in values]
    df = spark.createDataFrame(rows, "g string, s double, w long").repartition(6)
    got = {(r["g"], r["s"] if r["s"] == r["s"] else "nan"): (r["w_upto"], r["w_total"]) for r in running_sums(df, "s", double_bucket("s", 8), ["w"], ["g"]).collect()}
    upto = Window.partitionBy("g").orderBy("s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    brute = df.select("g", "s", F.sum("w").over(upto).alias("u"), F.sum("w").over(Window.partitionBy("g")).alias("t")).collect()
    assert got == {(r["g"], r["s"] if r["s"] == r["s"] else "nan"): (r["u"], r["t"]) for r in brute}


def test_double_bucket_is_monotone(spark):
    from claimbench.operators.ranking import double_bucket

    values = [float("-inf"), -1e300, -3.0, -1e-9, 0.0, 1e-9, 0.5, 0.7, 1.0, 85.0, 1e300, float("inf"), float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "s double")
    buckets = [r["b"] for r in df.select("s", double_bucket("s").alias("b")).orderBy("s").collect()]
    assert buckets == sorted(buckets)


def test_gather_sorted_keeps_duplicates_in_binary_order(spark):
    from claimbench.operators.ranking import gather_sorted

    ids = random_ids(2000) + ["Z", "a", "a", "été", None]
    df = spark.createDataFrame([("k", v) for v in ids] + [("m", "x")], "g string, v string").repartition(5)
    got = {r["g"]: r["vs"] for r in gather_sorted(df, ["g"], "v", "vs").collect()}
    assert got["k"] == sorted([v for v in ids if v is not None], key=lambda s: s.encode("utf-8"))
    assert got["m"] == ["x"]
