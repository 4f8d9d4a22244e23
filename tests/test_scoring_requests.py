"""Scoring requests and doubtful labels, on claims made up for the test."""
from claimbench.operators.scoring_requests import scoring_requests

CLAIM = "id string, patent_id string, number_in_patent long, text string, is_independent boolean"
LABEL = "claim_id string, standard string, label int"


def test_claims_are_asked_for_in_full_wording_and_once(spark, tmp_path):
    claims = [
        ("a1", "p", 1, " A method \n", True), ("a2", "p", 2, "of claim 1, fast", False), ("a3", "p", 3, "of claim 2, cheap", None),
        # Loaded twice under number 1: the lowest id counts.
        ("a1x", "p", 1, "Another method", True),
        # The same wordings in another patent; case counts.
        ("b1", "q", 1, "A method", True), ("b2", "q", None, " of claim 1, fast", False), ("b3", "q", 3, "a method", True),
        # Incomplete: a missing claim, a blank one and one without text, and what builds on them.
        ("c2", "r", 2, "of claim 1", False), ("c3", "r", 3, "of claim 2", False), ("c4", "r", 4, " \t", True), ("c5", "r", 5, "of claim 4", False), ("c6", "r", 6, None, True),
    ]
    labels = [(c[0], "S", 1) for c in claims if c[0] != "a1"] + [("a2", "T", 0), ("unknown", "S", 1)]
    requests, aside = scoring_requests(spark.createDataFrame(claims, CLAIM), spark.createDataFrame(labels, LABEL), str(tmp_path / "out"))
    fast = "A method\nof claim 1, fast"
    assert sorted(map(tuple, requests.collect())) == sorted([
        ("S", "A method", ["b1"], 1), ("S", "Another method", ["a1x"], 1), ("S", "a method", ["b3"], 1), ("S", fast, ["a2", "b2"], 2),
        ("S", f"{fast}\nof claim 2, cheap", ["a3"], 1), ("T", fast, ["a2"], 1),
    ])
    assert sorted(r["claim_id"] for r in aside.collect()) == ["c2", "c3", "c4", "c5", "c6"]
