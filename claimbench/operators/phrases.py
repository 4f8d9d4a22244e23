"""Phrases typical of the reasoning behind wrong predictions.

Phrases grow word by word: one of k + 1 words can only be frequent if both phrases of k words in it
are, so each round looks just at places where two frequent phrases follow one another. As a frequent
phrase is in at least one percent of the cases, there are few of them however many cases there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbench.operators.metrics import tag_outcomes
from claimbench.operators.search import chosen_reasoning, words_of
from claimbench.session import stored

#: Wrong cases that must hold a phrase, as a number and as a share of all, and phrases reported per standard and outcome.
LEAST_CASES, LEAST_SHARE, REPORTED = 3, 0.01, 100
GROUP = ["standard", "outcome"]


def log_likelihood_ratio(a: Column, n_a: Column, b: Column, n_b: Column) -> Column:
    """How strongly ``a`` of ``n_a`` and ``b`` of ``n_b`` speak against equal shares."""
    share = (a + b) / (n_a + n_b)
    parts = [(a, n_a * share), (n_a - a, n_a * (1 - share)), (b, n_b * share), (n_b - b, n_b * (1 - share))]
    return 2 * sum((F.when(x > 0, x * F.log(x / expected)).otherwise(0.0) for x, expected in parts), F.lit(0.0))


def error_phrases(scored: DataFrame, results: DataFrame, folder: str) -> DataFrame:
    """The phrases of two or more words that set wrong predictions most clearly apart from right ones.

    False positives are compared with true positives and false negatives with true negatives, per
    standard. n_wrong and n_right count the cases that hold a phrase. One that is always part of the same
    longer phrase is left out. Rounds are written below ``folder``.
    """
    tagged = tag_outcomes(scored)
    # What the prediction says decides which right cases a wrong one is compared with.
    cases = tagged.select(
        "standard", F.when(F.col("prediction") == 1, "FP").otherwise("FN").alias("outcome"), F.col("outcome").isin("FP", "FN").alias("wrong"), "job_id", "essentiality_likelihood"
    )
    cases = stored(cases, f"{folder}/cases")
    sizes = cases.groupBy(*GROUP).agg(F.count_if("wrong").alias("all_wrong"), F.count_if(~F.col("wrong")).alias("all_right"))
    sizes = stored(sizes.where("all_wrong > 0 AND all_right > 0"), f"{folder}/sizes")

    told = chosen_reasoning(cases, results).select(*GROUP, "wrong", "job_id", F.posexplode(words_of("essentiality_reasoning")).alias("at", "phrase"))
    places = stored(told.withColumn("last", F.col("phrase")), f"{folder}/places-1")
    following = Window.partitionBy("job_id", "standard").orderBy("at")
    found, words = None, 1
    while True:
        words += 1
        # The next place follows directly if its phrase is still there.
        longer = places.withColumns({"next_at": F.lead("at").over(following), "next": F.lead("last").over(following)}).where("next_at = at + 1")
        longer = longer.select(*GROUP, "wrong", "job_id", "at", F.concat_ws(" ", "phrase", "next").alias("phrase"), F.col("next").alias("last"), F.col("phrase").alias("start"))
        counts = longer.select(*GROUP, "phrase", "wrong", "job_id", "start").distinct().groupBy(*GROUP, "phrase", "start").agg(F.count_if("wrong").alias("n_wrong"), F.count_if(~F.col("wrong")).alias("n_right"))
        frequent = counts.join(sizes, GROUP).where((F.col("n_wrong") >= LEAST_CASES) & (F.col("n_wrong") >= LEAST_SHARE * F.col("all_wrong")))
        frequent = stored(frequent, f"{folder}/phrases-{words}")
        found = frequent if found is None else found.union(frequent)
        if frequent.isEmpty():
            break
        places = stored(longer.drop("start").join(frequent.select(*GROUP, "phrase"), [*GROUP, "phrase"], "left_semi").select(*places.columns), f"{folder}/places-{words}")

    # If a longer phrase is in as many cases, so is one with just one word more, before or after.
    end = F.regexp_replace("phrase", "^[^ ]+ ", "")
    parts = found.select(*GROUP, "n_wrong", "n_right", F.explode(F.array("start", end)).alias("phrase")).distinct()
    whole = found.join(parts, [*GROUP, "n_wrong", "n_right", "phrase"], "left_anti")
    a, b, n_a, n_b = (F.col(c).cast("double") for c in ("n_wrong", "n_right", "all_wrong", "all_right"))
    typical = whole.where(a / n_a > b / n_b).withColumn("strength", F.round(log_likelihood_ratio(a, n_a, b, n_b), 6))
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("strength"), "phrase"))
    return typical.withColumn("_rank", rank).where(F.col("_rank") <= REPORTED).select(*GROUP, "phrase", "n_wrong", "n_right", "strength")
