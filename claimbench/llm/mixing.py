"""Temperature mixing: how often each source's documents are used, so that small sources count for more.

A source with share p of all text gets the weight p**exponent, normalised. An exponent of 1
keeps the natural shares and 0 makes all sources equal; the one that meets a target is found by
cutting down its interval. Text is measured in bytes, which tokenizers turn into about as many tokens in any
language, with or without blanks between words. Weights become whole passes over a source and one partial pass, which takes documents
in a pseudo-random order, block by block, until its budget of bytes is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimbench.session import output_dir

#: Bits of a document's place in the order that number its block.
BLOCK_BITS = 12


def place(doc_id: Column, seed: int) -> Column:
    """Where a document stands in the order in which partial passes take documents."""
    return F.xxhash64(F.lit(seed), doc_id)


def solve_exponent(shares: DataFrame, max_passes: float | None = None, entropy: float | None = None, steps: int = 4, parts: int = 64) -> float:
    """Smallest exponent from 0 to 1 at which no source is used more than ``max_passes`` times as
    often as the least used one, and the entropy of the weights (in nats) is at most ``entropy``.

    ``shares`` has one row per source with its positive ``share`` of all text. Each step tries ``parts`` exponents at once.
    """
    low, high = 0.0, 1.0
    for _ in range(steps):
        width = (high - low) / parts
        tried = shares.select("share", F.explode(F.sequence(F.lit(1), F.lit(parts - 1))).alias("part")).withColumn("exponent", low + F.col("part") * width)
        weight, use = F.pow("share", "exponent"), F.pow("share", F.col("exponent") - 1)
        met = [
            row["exponent"]
            for row in tried.groupBy("exponent").agg(F.sum(weight).alias("total"), F.sum(weight * F.log(weight)).alias("logs"), (F.max(use) / F.min(use)).alias("ratio")).collect()
            if (max_passes is None or row["ratio"] <= max_passes) and (entropy is None or math.log(row["total"]) - row["logs"] / row["total"] <= entropy)
        ]
        high = min(met, default=high)
        low = high - width
    return high


def plan_mix(
    docs: DataFrame, folder: str, max_passes: float | None = 2.0, entropy: float | None = None, seed: int = 0,
    doc_id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """How to use each source: source, size (bytes of text), share, weight, passes (whole ones) and cut.

    The least used source is used exactly once, so every document is used. Documents whose
    ``place`` is at most ``cut`` are used once more than ``passes``; a null cut stands for none.
    Documents without a source are one source; sources without text are used once. Other columns are ignored. An empty table gives an empty plan. Working tables are
    written below ``folder``.
    """
    spark = docs.sparkSession
    places = docs.select(F.col(source).alias("source"), place(F.col(doc_id), seed).alias("place"), F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long").alias("size"))
    places.write.parquet(f"{folder}/places")
    places = spark.read.schema(places.schema).parquet(f"{folder}/places").withColumn("block", F.shiftright("place", 64 - BLOCK_BITS))

    # A source of any size is at most 4,096 rows from here on.
    blocks = places.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    totals = blocks.groupBy("source").agg(F.sum("block_size").alias("size"))
    everything = totals.agg(F.sum("size")).first()[0] or 1
    totals.withColumn("share", F.col("size") / everything).write.parquet(f"{folder}/shares")
    shares = spark.read.parquet(f"{folder}/shares")
    used = shares.where("share > 0")
    exponent = solve_exponent(used, max_passes, entropy)
    norm, least = used.agg(F.sum(F.pow("share", F.lit(exponent))), F.min(F.pow("share", F.lit(exponent - 1)))).first()

    use = F.when(F.col("share") > 0, F.pow("share", F.lit(exponent - 1)) / F.lit(least)).otherwise(1.0)
    weight = F.when(F.col("share") > 0, F.pow("share", F.lit(exponent)) / F.lit(norm)).otherwise(0.0)
    plan = shares.withColumn("weight", weight).withColumn("passes", F.floor(use + 1e-9)).withColumn("budget", (use - F.col("passes")) * F.col("size"))

    # The partial pass ends inside the last block that starts below the budget.
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    started = blocks.withColumn("before", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)))
    budgets = plan.select(F.col("source").alias("of"), "budget")
    last = started.join(budgets, F.col("source").eqNullSafe(F.col("of"))).where("before < budget").groupBy("of", "budget").agg(F.max(F.struct("block", "before")).alias("last"))
    last = last.select("of", "budget", F.col("last.block").alias("in_block"), "last.before")
    inside = places.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in_block")))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, 0))
    cuts = inside.withColumn("end", F.col("before") + so_far).where("end - size < budget").groupBy("of").agg(F.max("place").alias("cut"))
    plan.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "size", "share", "weight", F.col("passes").cast("int").alias("passes"), "cut"
    ).write.parquet(f"{folder}/plan")
    return spark.read.parquet(f"{folder}/plan")


def apply_mix(docs: DataFrame, plan: DataFrame, seed: int = 0, doc_id: str = "doc_id", source: str = "source", into: str = "copies") -> DataFrame:
    """``docs`` with a column ``into``: how often the plan uses each document, at least once.

    The plan has a row per source, so Spark broadcasts it if its files are small enough and
    otherwise splits large sources in the join. A column of ``docs`` with this name is replaced.
    """
    uses = plan.select(F.col("source").alias("__of"), F.col("passes").alias("__passes"), F.col("cut").alias("__cut"))
    extra = F.coalesce(place(F.col(doc_id), seed) <= F.col("__cut"), F.lit(False)).cast("int")
    joined = docs.join(uses, F.col(source).eqNullSafe(F.col("__of")), "left")
    return joined.withColumn(into, F.coalesce(F.col("__passes"), F.lit(1)) + extra).drop("__of", "__passes", "__cut")


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document is used when no source may be used more than twice as often as another."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "source", "text")
    plan = plan_mix(docs, output_dir(spark, "mix"))
    weights = plan.select(F.col("source").alias("of"), "share", "weight")
    used = apply_mix(docs.select("doc_id", "source"), plan)
    return used.join(weights, F.col("source").eqNullSafe(F.col("of")), "left").select("doc_id", "source", "copies", "share", "weight")
