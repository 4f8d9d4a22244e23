"""Claim trees, case search, figures over time and label repair, on cases worked out by hand."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimbench.operators import claim_trees, history, label_repair, search
from test_cases import T0, tables

CLAIM = "id string, patent_id string, number_in_patent long, text string, is_independent boolean"
JOB = "id string, claim_id string, project_patent_id string, batch_id string, created_at timestamp"
RESULT = "job_id string, standard string, essentiality_likelihood string, essentiality_reasoning string"


def scored(spark, scores, standard="S"):
    jobs = spark.createDataFrame([(f"j-{c}", c, None, "b", T0) for c in scores], JOB)
    return jobs, spark.createDataFrame([(f"j-{c}", standard, s, None) for c, s in scores.items()], RESULT)


@pytest.mark.parametrize("text, number", [
    ("The method of claim 4", 4), ("as in CLAIMS \n12 and 13", 12), ("claimed 5, claim form 6, claim 7", 7), ("disclaim 3", None),
    ("claim4", None), ("", None), (None, None), ("claim 99999999999999999999", None),
])
def test_numbers_that_claims_refer_to(spark, text, number):
    assert spark.createDataFrame([(text,)], "text string").select(claim_trees.referred_number()).first()[0] == number


def test_claims_contradict_the_claims_they_build_on(spark, tmp_path):
    claims = [
        ("c1", "p", 1, "A method", True), ("c2", "p", 2, "of claim 1", False), ("c2b", "p", 2, "of claim 1", False), ("c3", "p", 3, "of claim 2", None),
        # None of these three builds on anything: marked independent, a higher number, no patent.
        ("c4", "p", 4, "unlike claim 1", True), ("c5", "p", 5, "of claim 6", False), ("x", None, 2, "of claim 1", False),
        # A claim without a number may refer to any; other patents have claims of their own.
        ("n", "p", None, "of claim 3", False), ("q1", "q", 1, "A device", True),
    ]
    jobs, results = scored(spark, {"c1": "0.1", "c2": "HIGH", "c3": "0.9", "c4": "0.9", "c5": "0.9", "x": "0.9", "n": "1", "q1": "0"})
    found = claim_trees.inconsistent_claim_trees(spark.createDataFrame(claims, CLAIM), jobs, results, str(tmp_path / "out")).orderBy("claim_id").collect()
    assert [tuple(r) for r in found] == [("S", "c3", "p", 3, 3, 2, 2, 1), ("S", "n", "p", None, 4, 3, 2, 1)]


def test_a_long_chain_of_claims_takes_few_rounds(spark, tmp_path):
    links = spark.createDataFrame([(f"c{i:02}", f"c{i - 1:02}") for i in range(1, 40)], "claim_id string, parent_id string")
    found = claim_trees.claim_ancestors(links, str(tmp_path / "out"))
    assert found.count() == 39 * 40 // 2
    assert len(list((tmp_path / "out").iterdir())) == 8


def test_figures_at_the_end_of_each_month(spark):
    day = lambda m, d: dt.datetime(2026, m, d)
    jobs = [
        ("a", "c", None, "b", day(1, 31)), ("b", "c", None, "b", day(3, 2)), ("e", "c", None, "b", day(3, 1)), ("f", "d", None, "b", day(2, 1)),
        ("g", "unlabelled", None, "b", day(5, 9)), ("h", "c", None, "b", None), ("i", "c", None, "b", day(4, 1)),
    ]
    results = [("a", "S", "0.9", None), ("b", "S", "0.2", None), ("e", "S", "0.9", None), ("f", "S", "0.9", None), ("g", "T", "1", None), ("h", "S", "0.9", None), ("i", None, "0.9", None)]
    labels = spark.createDataFrame([("c", "S", 1), ("d", "S", 0), ("d", "S", 0), ("d", "T", 1)], "claim_id string, standard string, expected_essentiality int")
    found = history.metrics_as_of(spark.createDataFrame(jobs, JOB), spark.createDataFrame(results, RESULT), labels).orderBy("month").collect()
    # c is right until its score falls in March; d is wrong from February on; nothing changes until the last job of all, in May.
    assert [(r["standard"], r["month"].month, r["tp"], r["tn"], r["fp"], r["fn"]) for r in found] == [
        ("S", 1, 1, 0, 0, 0), ("S", 2, 1, 0, 1, 0), ("S", 3, 0, 0, 1, 1), ("S", 4, 0, 0, 1, 1), ("S", 5, 0, 0, 1, 1)
    ]


def test_best_periods_match_trying_all():
    rng = np.random.default_rng(4)
    for days in range(1, 9):
        n = rng.integers(1, 60, days)
        right = np.where(np.arange(days) < days // 2, n, rng.integers(0, 2, days))

        def cost(a, b):
            total, good = int(n[a:b].sum()), int(right[a:b].sum())
            return -2 * sum(x * math.log(x / total) for x in (good, total - good) if x)

        def total(cuts):
            begins = [0, *cuts, days]
            return sum(cost(a, b) for a, b in zip(begins, begins[1:])) + 2 * math.log(days) * len(cuts)

        every = [c for k in range(days) for c in itertools.combinations(range(1, days), k)]
        least = min(map(total, every))
        assert history.best_periods(n, right) == [0, *min((c for c in every if total(c) < least + 1e-9), key=lambda c: (len(c), c))]


def test_change_points_skip_days_without_claims(spark):
    jobs, results, labels = [], [], []
    for day in (0, 1, 2, 5, 6, 7):
        for i in range(20):
            jobs.append((f"{day}-{i}", f"c{i}", None, "b", T0 + dt.timedelta(days=day, hours=i)))
            results.append((f"{day}-{i}", "S", "0.9" if day < 5 else "0.1", None))
    labels = spark.createDataFrame([(f"c{i}", "S", 1) for i in range(20)], "claim_id string, standard string, expected_essentiality int")
    found = history.quality_change_points(spark.createDataFrame(jobs, JOB), spark.createDataFrame(results, RESULT), labels).orderBy("first_day").collect()
    first = T0.date()
    assert [tuple(r) for r in found] == [
        ("S", first, first + dt.timedelta(days=2), 60, 60, 1.0, None), ("S", first + dt.timedelta(days=5), first + dt.timedelta(days=7), 60, 0, 0.0, -1.0)
    ]


def test_questions_are_answered_from_the_index_alone(spark, tmp_path):
    claims = spark.createDataFrame([("a", "p", 1, "An UPLINK preamble; uplink!", True), ("b", "p", 2, "a preamble", False), ("c", "p", 3, None, True)], CLAIM)
    jobs, results = scored(spark, {"a": "1", "b": "1", "c": "1", "gone": None})
    extra = spark.createDataFrame([("j-b", "S", "1", "Übertragung im uplink"), ("j-b", "S", "1", "not the greatest"), ("j-b", "S", "0", "Ω not chosen")], RESULT)
    search.build_case_index(jobs, results.union(extra), claims, str(tmp_path / "index"))
    found = search.search_cases(spark, str(tmp_path / "index"), ["Uplink preamble?", "übertragung", "nothing else", "Uplink preamble?"]).collect()
    # Four cases of 4, 5, 0 and 0 words.
    fit = lambda d, f, length: math.log(1 + (4 - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / (9 / 4))
    wanted = {
        ("Uplink preamble?", 1, "a", fit(2, 2, 4) + fit(2, 1, 4)), ("Uplink preamble?", 2, "b", 2 * fit(2, 1, 5)), ("übertragung", 1, "b", fit(1, 1, 5)),
    }
    assert {(r["question"], r["rank"], r["claim_id"], r["fit"]) for r in found} == {(q, k, c, round(x, 6)) for q, k, c, x in wanted}


def test_long_cases_in_large_indexes_are_ranked(spark, tmp_path):
    claims = spark.createDataFrame([(c, "p", 1, "uplink " + c, True) for c in "abcd"], CLAIM)
    jobs, results = scored(spark, dict.fromkeys("abcd", "1"))
    index = str(tmp_path / "index")
    search.build_case_index(jobs, results, claims, index)
    # Lengths times cases go beyond 32 bits.
    postings = spark.read.parquet(f"{index}/postings").withColumn("length", F.lit(2**30))
    spark.createDataFrame(postings.collect(), postings.schema).write.mode("overwrite").parquet(f"{index}/postings")
    found = search.search_cases(spark, index, ["uplink"], 3).orderBy("rank").collect()
    assert [(r["rank"], r["claim_id"]) for r in found] == [(1, "a"), (2, "b"), (3, "c")]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_suggested_numbers_are_the_nearest(spark, tmp_path):
    rng = random.Random(6)
    number = lambda: "".join(rng.choice("US12") for _ in range(rng.randint(1, 6)))
    stored = sorted({number() for _ in range(25)})
    sheet = [number() for _ in range(40)] + [" us-12 ", "--", "", None, "US12345678901234567890"]
    t = tables(
        spark, tmp_path, patents=[(f"p{i}", x) for i, x in enumerate(stored)] + [("none", None)],
        patent_claims=[(f"c{i}", f"p{i}", 1, "x", True) for i in range(len(stored))], label_sheets=[("TRUE POSITIVES", x, n) for x in sheet for n in (1, 2)],
    )
    plain = lambda x: "".join(c for c in x.upper() if c.isalnum())
    wanted = set()
    for x in {x for x in sheet if x is not None and x not in stored}:
        near = {s: edits(plain(x), plain(s)) for s in stored} if plain(x) else {}
        least = min(near.values(), default=9)
        n = 2 * sheet.count(x)
        wanted |= {(x, s, d, n, n // 2) for s, d in near.items() if d == least} if least <= 2 else {(x, None, None, n, 0)}
    found = label_repair.publication_suggestions(t.label_sheets, t.patents, t.patent_claims).collect()
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_budget_goes_where_it_lowers_variance_most():
    bands = {-1: (3, 0.5), 2: (9, 0.1), 7: (6, 0.4)}
    variance = lambda chosen: sum(n * n * p * (1 - p) / chosen[b] for b, (n, p) in bands.items())
    for budget in range(3, 19):
        options = [dict(zip(bands, x)) for x in itertools.product(range(1, 4), range(1, 10), range(1, 7)) if sum(x) == min(budget, 18)]
        assert variance(label_repair.divide_budget(bands, budget)) == pytest.approx(min(map(variance, options)))


def test_unlabelled_claims_are_drawn_by_band(spark):
    jobs, results = scored(spark, {f"c{i:03}": f"{i % 100 / 100}" for i in range(400)} | {"unknown": "0.5", "odd": "HIGH"})
    claims = spark.createDataFrame([(f"c{i:03}", "p", i, "x", True) for i in range(400)] + [("odd", "p", 1, "x", True)], CLAIM)
    labels = spark.createDataFrame([(f"c{i:03}", "S", i % 2) for i in range(100)], "claim_id string, standard string, expected_essentiality int")
    draw = lambda seed, parts: {tuple(r) for r in label_repair.next_claims_to_label(jobs.repartition(parts), results, claims, labels, "S", 50, seed).collect()}
    found = draw(1, 2)
    assert found == draw(1, 5) != draw(2, 2) and len(found) == 50
    assert {(band, n) for _, _, band, n, _ in found} == {(-1, 1)} | {(b, 30) for b in range(10)}
    assert all(c >= "c100" and (score is None or band == int(score * 10 + 1e-9)) for c, score, band, *_ in found)
    with pytest.raises(ValueError):
        label_repair.next_claims_to_label(jobs, results, claims, labels, "S", 10)
