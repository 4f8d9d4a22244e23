"""From raw documents to packed token sequences, in five stages.

Documents in no known language go; of exact copies and then of near copies one stays; documents
of small sources are repeated; what is left is encoded and packed. Each stage is written as
Parquet and read again by the next, so a lost executor costs at most the work of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbench.llm.exact_copies import mark_copies
from claimbench.llm.language import identify, train
from claimbench.llm.mixing import apply_mix, plan_mix
from claimbench.llm.near_copies import mark_near_copies
from claimbench.llm.packing import pack_documents
from claimbench.llm.tokens import default_tokenizer
from claimbench.session import output_dir

#: How often a source may be used for each use of the least used one.
MAX_PASSES = 2.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language a model trained on the labelled ones accepts. With nothing to learn from, all stay."""
    model = train(docs)
    if model is None:
        return docs
    found = identify(docs, model, into=("__language", "__score", "__accepted"))
    return found.where("__accepted").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with identical texts, the one with the largest id; rows that repeat it count once."""
    kept = mark_copies(docs, output_dir(spark, "recipes")).where("kept").select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__text"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("__id")) & (digest == F.col("__text"))).dropDuplicates(["__id", "__text"]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by similarity, the one with the smallest id."""
    others = mark_near_copies(docs, output_dir(spark, "near-copies")).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of small sources repeated so that these sources count for more.

    Rows are dealt out and sorted by a hash, which keeps the copies of a document apart.
    """
    mixed = apply_mix(docs, plan_mix(docs, output_dir(spark, "mix"), max_passes=MAX_PASSES), into="__copies")
    repeated = mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    dealt = repeated.withColumn("__place", F.xxhash64("doc_id", F.xxhash64("text"), "__copy"))
    return dealt.repartition("__place").sortWithinPartitions("__place").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1,024."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("known languages", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixed sources", mix_sources),
    ("packed sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
