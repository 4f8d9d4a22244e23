"""Near copies where rows repeat ids."""

from claimbench.llm import near_copies


def test_empty_rows_with_the_same_id_link_nothing(spark, tmp_path):
    # 35 of 45 shingles in common: a similarity of 0.78, which bitmaps alone can't rule out.
    words = [f"w{i}" for i in range(60)]
    one, other = words[:44], [*words[:39], *words[50:55]]
    docs = spark.createDataFrame([(1, " ".join(one)), (2, " ".join(other)), (1, ""), (2, "")], "doc_id long, text string")
    found = near_copies.mark_near_copies(docs, str(tmp_path / "out")).where("n_shingles > 0").collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {1: 1, 2: 2}
