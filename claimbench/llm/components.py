"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each linked node can reach: node, root.

    ``links`` has a and b, in any order and number. Every round links the neighbours of a node to
    the smallest of them, first those above the node and then those below it, until each
    component is a star around its smallest node; the number of rounds grows with the logarithm
    of the graph's size. Rounds are written below ``folder``, which cuts their lineage.
    """
    spark = links.sparkSession
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    before = None
    for step in range(100):
        pairs.write.parquet(f"{folder}/round-{step}")
        pairs = spark.read.schema("node long, root long").parquet(f"{folder}/round-{step}")
        state = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()
        if state == before:
            return pairs
        before = state
        both = pairs.union(pairs.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
        above = both.where("near > node").join(least, "node").select(F.col("near").alias("node"), "root").distinct()
        least = above.groupBy("node").agg(F.min("root").alias("least"))
        below = above.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        pairs = below.union(least.toDF("node", "root")).distinct()
    raise RuntimeError("components did not settle")
