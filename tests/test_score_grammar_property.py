"""Random score texts parsed by Spark and by a plain Python reading of the same grammar."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from claimbench.functions.scores import parse_score, predict

GRAMMAR = re.compile(r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)", re.IGNORECASE | re.ASCII)
PIECES = ["0", "1", "7", "9", ".", "e", "E", "+", "-", " ", "inf", "Infinity", "NaN", "%", ",", "d", "x", "_", "\n", "HIGH", "0.7"]


def python_score(text):
    if text is None or not GRAMMAR.fullmatch(text):
        return None
    return float(text)


texts = st.one_of(st.none(), st.lists(st.sampled_from(PIECES), min_size=0, max_size=6).map("".join))


@settings(max_examples=1, deadline=None)
@given(st.lists(texts, min_size=300, max_size=300))
def test_spark_parsing_matches_the_grammar(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "text string")
    rows = df.select("text", parse_score("text").alias("v"), predict(parse_score("text")).alias("p")).collect()
    for row in rows:
        expected = python_score(row["text"])
        got = row["v"]
        if expected is None:
            assert got is None, row["text"]
        elif math.isnan(expected):
            assert got is not None and math.isnan(got), row["text"]
        else:
            assert got == expected, row["text"]
        expected_p = 1 if expected is not None and (math.isnan(expected) or expected > 0.7) else 0
        assert row["p"] == expected_p, row["text"]
