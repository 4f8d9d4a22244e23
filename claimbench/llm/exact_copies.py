"""Exact copies of documents, found by recipes of content-defined chunks.

A text is cut where its content says so: after a line or sentence end, once a chunk has its
least length. An edit therefore changes only the chunks around it. Chunks get identifiers,
which are verified by comparing the contents of all chunks that share one; documents are then
compared by their ordered lists of identifiers, and their texts don't move again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbench.session import output_dir

#: Least and greatest number of characters in a chunk.
LEAST, MOST = 512, 8192


def chunks(text: Column) -> Column:
    """The chunks of a text, in order; together they are the text. An empty text has none."""
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{{LEAST},{MOST}}}?(?<=[\n.!?])|.{{1,{MOST}}}"), F.lit(0))


def identifier(chunk: Column) -> Column:
    """128 bits from two seeds."""
    return F.struct(F.xxhash64(chunk).alias("a"), F.xxhash64(F.lit("chunk"), chunk).alias("b"))


def mark_copies(docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical; null counts as empty. Of equal texts, the row with
    the largest id stays; if rows repeat that id, one of them does. Rows without an id stay
    only if none of their group has one. Other columns are ignored. Recipes are written below
    ``folder``.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    recipes = rows.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        F.transform(chunks(F.col("text")), identifier).alias("recipe"),
        F.sha2("text", 256).alias("text_sha256"),
    )
    recipes.write.parquet(f"{folder}/recipes")
    recipes = docs.sparkSession.read.schema(recipes.schema).parquet(f"{folder}/recipes")

    pieces = rows.select(F.explode(chunks(F.col("text"))).alias("chunk")).withColumn("id", identifier(F.col("chunk")))
    shared = pieces.groupBy("id").agg(F.min("chunk").alias("least"), F.max("chunk").alias("greatest")).where("least != greatest")
    # An identifier that stands for two contents is all but impossible; recipes then also hold the text's digest.
    recipe = F.struct("recipe", F.lit("") if shared.isEmpty() else F.col("text_sha256"))
    recipes = recipes.withColumn("recipe", recipe)

    groups = recipes.groupBy("recipe").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")).where("group_size > 1")
    keep = F.coalesce("keep", F.struct("doc_id", "row"))
    return recipes.join(groups, "recipe", "left").select(
        "doc_id", keep["doc_id"].alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), (keep["row"] == F.col("row")).alias("kept"), "text_sha256"
    )


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return mark_copies(spark.read.parquet(f"{source_dir}/documents.parquet"), output_dir(spark, "recipes"))


#: The same groups, from whole texts.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
