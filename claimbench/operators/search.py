"""Full-text search over scored cases: a stored index of words, and BM25 ranking from the index alone.

A case is a claim with its latest finished job for a standard; its words are those of the claim and
of the job's reasoning. The index holds one row per word and case with all that ranking needs. Its files are
sorted by word, so a question reads only the parts that hold its words and no text at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimbench.operators.selection import latest_per_key, result_candidates

#: Weight of repeated words and of a case's length in the ranking.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: Cases whose words are counted and sorted in one task and make one file of the index.
FILE_CASES = 50_000


def words_of(text: str | Column) -> Column:
    """All words of a text in lower case: runs of letters and decimal digits. A null text has none."""
    found = F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))
    return F.coalesce(F.transform(found, F.lower), F.array().cast("array<string>"))


def chosen_reasoning(chosen: DataFrame, results: DataFrame) -> DataFrame:
    """``chosen`` (job_id, standard, essentiality_likelihood and more) with the reasoning behind each score.

    If a job has several results with the chosen score text for the standard, the greatest reasoning counts.
    """
    r = results.select(
        F.col("job_id").alias("_job"), F.col("standard").alias("_standard"), F.col("essentiality_likelihood").alias("_text"), "essentiality_reasoning"
    )
    same = (F.col("job_id") == F.col("_job")) & (F.col("standard") == F.col("_standard")) & F.col("essentiality_likelihood").eqNullSafe(F.col("_text"))
    first = F.row_number().over(Window.partitionBy("job_id", "standard").orderBy(F.col("essentiality_reasoning").desc_nulls_last()))
    return chosen.join(r, same).withColumn("_rank", first).where("_rank = 1").select(*chosen.columns, "essentiality_reasoning")


def build_case_index(jobs: DataFrame, results: DataFrame, claims: DataFrame, folder: str) -> None:
    """Write the index of all cases below the new folder ``folder``.

    ``cases`` has one row per case, with numbers (case_id) that rise with claim and standard;
    ``postings`` has word, case_id, n (occurrences in the case) and length (all words of the case);
    ``words`` how many cases have each word.
    """
    spark = jobs.sparkSession
    latest = latest_per_key(result_candidates(jobs.where(F.col("claim_id").isNotNull()), results, non_null_standard=True), ["claim_id", "standard"])
    ordered = latest.repartitionByRange("claim_id", "standard").sortWithinPartitions("claim_id", "standard")
    ordered.select(F.monotonically_increasing_id().alias("case_id"), "claim_id", "standard", "job_id", "essentiality_likelihood").write.parquet(f"{folder}/cases")
    cases = spark.read.parquet(f"{folder}/cases")

    # Words take far more room than the texts they come from, so there are at least so many tasks that none gets too many cases.
    parts = cases.count() // FILE_CASES + 1
    texts = claims.select(F.col("id").alias("claim_id"), "text").repartition(parts, "claim_id")
    told = chosen_reasoning(cases, results).repartition(parts, "claim_id").join(texts.hint("merge"), "claim_id", "left")
    count_words(told).sortWithinPartitions("word", "case_id").write.parquet(f"{folder}/postings")
    spark.read.parquet(f"{folder}/postings").groupBy("word").agg(F.count("*").alias("n_cases"), F.sum("n").alias("n_words")).repartitionByRange("word").sortWithinPartitions("word").write.parquet(f"{folder}/words")


def count_words(told: DataFrame) -> DataFrame:
    """word, case_id, n and length for each distinct word of a case's text and reasoning, counted within its row."""
    words = told.select("case_id", F.array_sort(F.concat(words_of("text"), words_of("essentiality_reasoning"))).alias("words"))
    # Equal words lie side by side: where each one's run starts, and at last the end of all.
    starts = F.filter(F.sequence(F.lit(0), F.size("words")), lambda i: ~F.get("words", i).eqNullSafe(F.get("words", i - 1)))
    runs = words.withColumn("starts", starts)
    counted = F.transform("starts", lambda at, i: F.struct(F.get("words", at).alias("word"), (F.get("starts", i + 1) - at).cast("long").alias("n")))
    return runs.select("case_id", F.size("words").alias("length"), F.inline(counted)).where("word IS NOT NULL").select("word", "case_id", "n", "length")


def search_cases(spark: SparkSession, folder: str, questions: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` cases that fit each distinct question best, of those that share a word with it.

    Only the index below ``folder`` is read. Equal fits, to six decimals, rank by claim and standard.
    """
    asked = spark.createDataFrame([(q,) for q in sorted(set(questions))], "question string")
    asked = asked.select("question", F.explode(F.array_distinct(words_of("question"))).alias("word"))
    # As a filter on the scan, the questions' few words skip all other parts of the files.
    wanted = F.col("word").isin([row["word"] for row in asked.select("word").distinct().collect()])

    n_cases = spark.read.parquet(f"{folder}/cases").count()
    n_words = spark.read.parquet(f"{folder}/words").agg(F.sum("n_words")).first()[0] or 0
    known = spark.read.parquet(f"{folder}/words").where(wanted).select("word", "n_cases")
    postings = spark.read.parquet(f"{folder}/postings").where(wanted)

    rarity = F.log(1 + (n_cases - F.col("n_cases") + 0.5) / (F.col("n_cases") + 0.5))
    relative_length = F.col("length").cast("double") * n_cases / max(n_words, 1)
    weight = rarity * (SATURATION + 1) * F.col("n") / (F.col("n") + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative_length))
    fits = postings.join(F.broadcast(asked.join(known, "word")), "word").groupBy("question", "case_id").agg(F.round(F.sum(weight), 6).alias("fit"))
    rank = F.row_number().over(Window.partitionBy("question").orderBy(F.desc("fit"), "case_id"))
    best = fits.withColumn("rank", rank).where(F.col("rank") <= k)
    return spark.read.parquet(f"{folder}/cases").join(F.broadcast(best), "case_id").select("question", "rank", "claim_id", "standard", "job_id", "fit")
