import math

import pytest
from claimbench.functions.scores import parse_score, parse_score_strict, predict, score_form

# Score texts and the prediction each must give at 0.7 (null and malformed text count 0.0).
PREDICTIONS = [
    ("0.70001", 1), ("0.9", 1), (".9", 1), ("+0.9", 1), ("9e-1", 1), ("1.", 1), ("85", 1),
    ("0.7", 0), ("0.70", 0), ("0", 0), ("-1", 0),
    (None, 0), ("", 0), ("HIGH", 0), ("85%", 0), ("0,9", 0), ("0.9d", 0), ("0x1p0", 0), ("1_0", 0),
    ("NaN", 1), ("inf", 1), ("-inf", 0), (" 0.9 ", 0), ("0.9\n", 0), ("Infinity", 1), ("+nan", 1),
]


def test_predictions_follow_the_number_grammar(spark):
    df = spark.createDataFrame(PREDICTIONS, "text string, expected int")
    got = df.select("text", "expected", predict(parse_score("text")).alias("p")).collect()
    for row in got:
        assert row["p"] == row["expected"], row["text"]


def test_parsed_values(spark):
    df = spark.createDataFrame([(".9",), ("9e-1",), ("85",), ("0,9",), ("NaN",), ("-Infinity",), (" 0.5",)], "text string")
    values = {r["text"]: r["v"] for r in df.select("text", parse_score("text").alias("v")).collect()}
    assert values[".9"] == pytest.approx(0.9)
    assert values["9e-1"] == pytest.approx(0.9)
    assert values["85"] == 85.0
    assert values["0,9"] is None
    assert math.isnan(values["NaN"])
    assert values["-Infinity"] == float("-inf")
    assert values[" 0.5"] is None


def test_padded_numbers_parse_when_blanks_are_allowed(spark):
    df = spark.createDataFrame([(" 0.91 ",), ("\t.5\n",), ("HIGH",)], "text string")
    got = {r["text"]: r["v"] for r in df.select("text", parse_score("text", allow_blanks=True).alias("v")).collect()}
    assert got[" 0.91 "] == pytest.approx(0.91)
    assert got["\t.5\n"] == pytest.approx(0.5)
    assert got["HIGH"] is None


def test_strict_parsing_fails_on_malformed_text(spark):
    ok = spark.createDataFrame([(" 0.9 ",), (None,), ("1e3",)], "text string")
    assert [r["v"] for r in ok.select(parse_score_strict("text").alias("v")).collect()] == [0.9, None, 1000.0]
    bad = spark.createDataFrame([("0.9",), ("85%",)], "text string")
    with pytest.raises(Exception, match="85%"):
        bad.select(parse_score_strict("text").alias("v")).collect()


def test_score_forms(spark):
    rows = [(None, "null"), ("", "empty"), ("0.5", "number"), ("NaN", "special"), ("inf", "special"), (" 0.91 ", "padded"), ("HIGH", "other"), ("85%", "other")]
    df = spark.createDataFrame(rows, "text string, form string")
    for r in df.select("form", score_form("text").alias("got")).collect():
        assert r["got"] == r["form"]
