"""Each stage of the corpus pipeline on small tables made up for the tests, with odd rows."""

import random
from collections import defaultdict

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean"


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["an", "el", "ou", "ri", "ka"]) for _ in range(rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    near = prose(1).split(" ")
    rows = [(i, prose(i), None, "big", 1, True) for i in range(1, 60)] + [(i, prose(i), None, "small", None, None) for i in range(60, 70)]
    rows += [(100, prose(1), None, None, 1, False), (101, " ".join([*near[:-1], "changed"]), None, "big", 1, True), (1, prose(1), None, "big", 1, True)]
    rows += [(102, None, None, None, None, None), (103, "", None, "small", 0, None), (None, "no id", None, "big", 1, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def ids(table):
    return sorted((r["doc_id"] if r["doc_id"] is not None else -1) for r in table.collect())


def test_without_labels_every_language_stays(spark, docs):
    assert ids(corpus_pipeline.keep_known_languages(spark, docs, "")) == ids(docs)


def test_texts_without_letters_go(spark):
    said = [(i, prose(i), "xx", None, None, None) for i in range(30)] + [(40, "12 34", None, None, None, None), (41, None, None, None, None, None)]
    kept = ids(corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(said, SCHEMA), ""))
    assert set(kept) <= set(range(30)) and len(kept) >= 29


def test_one_of_equal_texts_stays(spark, docs):
    # Null and empty are equal; the largest id stays.
    assert ids(corpus_pipeline.drop_exact_copies(spark, docs, "")) == sorted([-1, *range(2, 70), 100, 101, 103])


def test_one_of_similar_texts_stays(spark, docs):
    assert ids(corpus_pipeline.drop_near_copies(spark, docs, "")) == sorted([-1, 1, *range(1, 70), 102, 103])


def test_small_sources_are_repeated_and_copies_kept_apart(spark, docs, tmp_path):
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and set(ids(mixed)) == set(ids(docs)) and mixed.where("source = 'small'").count() > 11
    corpus_pipeline.mix_sources(spark, docs.where("doc_id BETWEEN 2 AND 99"), "").write.parquet(str(tmp_path / "mixed"))
    order = defaultdict(list)
    for at, r in enumerate(spark.read.parquet(str(tmp_path / "mixed")).collect()):
        order[r["doc_id"]].append(at)
    repeated = [x for x in order.values() if len(x) > 1]
    assert repeated and sum(x[1] - x[0] == 1 for x in repeated) <= len(repeated) // 4


def test_all_documents_are_packed(spark, docs):
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {r["doc_id"] for r in pieces} == {r["doc_id"] for r in docs.collect()}


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_no_documents(spark, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), "").count() == 0
