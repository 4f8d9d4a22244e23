"""Getting more out of labels: the patents that unmatched sheet rows mean, and what to label next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbench.functions.scores import parse_score
from claimbench.operators.labels import claim_label_set
from claimbench.operators.ranking import hash_bucket, number_rows
from claimbench.operators.selection import latest_job_per_claim


def comparable_number(number: str) -> Column:
    """A publication number's letters and digits in upper case; null if it has none."""
    return F.nullif(F.regexp_replace(F.upper(number), r"[^\p{L}\p{Nd}]", ""), F.lit(""))


def shortened(text: str, most: int) -> Column:
    """All distinct texts that ``text`` becomes when up to ``most`` characters are left out."""
    variants = F.array(F.col(text))
    for _ in range(most):
        without_one = lambda v: F.transform(
            F.when(F.char_length(v) > 0, F.sequence(F.lit(1), F.char_length(v))).otherwise(F.array().cast("array<int>")),
            lambda i: F.concat(F.substring(v, F.lit(1), i - 1), F.substring(v, i + 1, F.char_length(v))),
        )
        variants = F.array_distinct(F.concat(variants, F.flatten(F.transform(variants, without_one))))
    return variants


def publication_suggestions(sheets: DataFrame, patents: DataFrame, claims: DataFrame, most: int = 2) -> DataFrame:
    """For each publication number in the sheets that no patent has, the patents' numbers nearest to it.

    Numbers are compared by letters and digits only. Two that are at most ``most`` edits apart become equal when
    up to as many characters are left out of both, so an equality join on shortened numbers finds all
    of them without comparing every pair; their distance is then measured. n_resolved counts the sheet
    rows whose claim exists in a patent with the suggested number.
    """
    numbers = patents.where("publication_number IS NOT NULL").select(F.col("publication_number").alias("suggestion")).distinct()
    rows = sheets.where("publication_number IS NOT NULL").groupBy("publication_number", "claim_number").agg(F.count("*").alias("n"))
    rows = rows.join(numbers, F.col("publication_number") == F.col("suggestion"), "left_anti")
    lost = rows.groupBy("publication_number").agg(F.sum("n").alias("n_rows"))

    read = lost.select("publication_number", comparable_number("publication_number").alias("read")).where("read IS NOT NULL")
    stored = numbers.select("suggestion", comparable_number("suggestion").alias("stored")).where("stored IS NOT NULL")
    near = read.withColumn("short", F.explode(shortened("read", most))).join(stored.withColumn("short", F.explode(shortened("stored", most))), "short")
    near = near.select("publication_number", "suggestion", F.levenshtein("read", "stored").alias("distance")).where(F.col("distance") <= most).distinct()
    least = near.groupBy("publication_number").agg(F.min("distance").alias("distance"))
    suggested = near.join(least, ["publication_number", "distance"])

    there = claims.where("number_in_patent IS NOT NULL").select(F.col("patent_id").alias("id"), F.col("number_in_patent").alias("claim_number")).join(patents, "id")
    there = there.select(F.col("publication_number").alias("suggestion"), "claim_number").distinct()
    resolved = suggested.join(rows, "publication_number").join(there, ["suggestion", "claim_number"]).groupBy("publication_number", "suggestion").agg(F.sum("n").alias("n_resolved"))
    return lost.join(suggested, "publication_number", "left").join(resolved, ["publication_number", "suggestion"], "left").select(
        "publication_number", "suggestion", "distance", "n_rows", F.coalesce("n_resolved", F.lit(0)).alias("n_resolved")
    )


def score_band(score: str = "score") -> Column:
    """Tenth of the score range, from 0 to 9; -1 for a score that is missing or outside of 0 to 1."""
    return F.when(F.col(score).between(0.0, 1.0), F.least(F.floor(F.col(score) * 10), F.lit(9))).otherwise(-1).cast("int")


def divide_budget(bands: dict[int, tuple[int, float]], budget: int) -> dict[int, int]:
    """How many claims to label in each band so that the estimated number of essential claims varies least.

    ``bands`` has each band's number of candidates and the share of essential claims expected there. Every band
    gets one; each further claim goes where it lowers the variance most, ties to the lower band.
    """
    chosen = {band: min(1, n) for band, (n, _) in bands.items()}
    for _ in range(min(budget, sum(n for n, _ in bands.values())) - sum(chosen.values())):
        gain = {b: n * n * p * (1 - p) / (chosen[b] * (chosen[b] + 1)) for b, (n, p) in bands.items() if chosen[b] < n}
        chosen[min(gain, key=lambda b: (-gain[b], b))] += 1
    return chosen


def next_claims_to_label(jobs: DataFrame, results: DataFrame, claims: DataFrame, claim_labels: DataFrame, standard: str, budget: int = 500, seed: int = 42) -> DataFrame:
    """Up to ``budget`` scored claims without a label whose labels would tell most about how many claims are essential.

    Within a band of scores, claims are drawn by a hash of their ids and the seed.
    """
    if budget < 11:
        raise ValueError("the budget must allow one claim for each of 11 bands")
    labels = claim_label_set(claim_labels, standard)
    latest = latest_job_per_claim(jobs, results, standard).select("claim_id", parse_score("essentiality_likelihood").alias("score"))
    banded = latest.withColumn("band", score_band()).join(labels, "claim_id", "left")
    banded = banded.join(claims.select(F.col("id").alias("claim_id")).distinct().withColumn("exists", F.lit(True)), "claim_id", "left")
    open_claims = banded.where("label IS NULL AND exists")
    counts = banded.groupBy("band").agg(F.count_if(F.col("label").isNull() & F.col("exists")).alias("n"), F.count("label").alias("labelled"), F.count_if(F.col("label") == 1).alias("positive"))
    # Eleven bands at most.
    bands = {r["band"]: (r["n"], (r["positive"] + 1) / (r["labelled"] + 2)) for r in counts.collect() if r["n"]}
    chosen = divide_budget(bands, budget)
    plan = jobs.sparkSession.createDataFrame([(b, n, chosen[b]) for b, (n, _) in bands.items()], "band int, n_candidates long, n_chosen long")

    drawn = F.xxhash64(F.lit(seed), "claim_id")
    ranked = number_rows(open_claims.withColumn("_draw", drawn), [F.col("_draw"), F.col("claim_id")], hash_bucket("_draw"), by=["band"], position="_position", group_size=None)
    return ranked.join(plan, "band").where("_position <= n_chosen").select("claim_id", "score", "band", "n_candidates", "n_chosen")
