"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents(spark, data_dir):
    root = str(data_dir / "sf0.01")
    documents = spark.read.parquet(f"{root}/documents.parquet")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = corpus_pipeline.run(spark, root).collect()
    kept = {r.doc_id for r in rows}
    assert len(kept) == len(rows) and 0.5 * documents.count() < len(rows) < documents.count()
    assert all(len(r.token_ids) == 4 * r.n_tokens for r in rows)
    assert not [i for i in kept if i in labels and labels[i].quality == 0]
    items = [r.text for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    assert not [r.doc_id for r in rows if any(i in r.text for i in items)]


def test_empty_documents(spark, data_dir):
    root = str(data_dir / "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs.limit(0), root)
        assert got.columns == docs.columns and got.count() == 0


def test_near_copies_from_80_percent_are_removed(spark):
    # Made-up texts of 100 words; with one word changed and the end missing, 83 of 101 shingles are shared.
    words = [f"word{i}" for i in range(100)]
    near = [*words[:50], "other", *words[51:93]]
    rows = [(1, " ".join(words)), (2, " ".join(near)), (3, "a text of its own that nothing else is like")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()} == {1, 3}


def test_other_columns_come_back_unchanged(spark, data_dir):
    root = str(data_dir / "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").selectExpr(
        "*", "'a' as quality", "'b' as score", "'c' as overall_quality", "'d' as row", "'e' as host")
    for _, stage in corpus_pipeline.STAGES[:2]:
        got = stage(spark, docs, root)
        assert got.columns == docs.columns
        assert [tuple(r) for r in got.select("quality", "score", "overall_quality", "row", "host").distinct().collect()] == [tuple("abcde")]
