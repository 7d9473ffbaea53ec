"""Document quality: labelled documents, shrinkage of sparse sites, odd rows."""

from __future__ import annotations

import numpy as np

from followtrack.llm import quality


def test_labelled_documents(spark, data_dir):
    root = str(data_dir / "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").selectExpr("doc_id", "quality as label")
    rows = quality.document_quality(spark, root).join(labels, "doc_id").toPandas()
    assert (rows.kept == (rows.label == 1)).mean() > 0.98
    assert rows.kept[rows.label == 1].mean() > 0.99


def test_model_on_unseen_documents(spark, data_dir):
    root = str(data_dir / "sf0.1")
    documents = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = quality.fit_text_model(documents, labels.where("doc_id % 2 = 0"))
    odds = documents.join(labels.where("doc_id % 2 = 1"), "doc_id").select("quality", model.log_odds(documents.text).alias("o")).toPandas()
    assert ((odds.o > 0) == (odds.quality == 1)).mean() > 0.97


def test_sparse_sites_stay_near_the_global_share(spark):
    rows = [("a", "x", 0.0)] * 400 + [("b", "x", 1.0)] * 400 + [("c", "x", 0.9)] * 300 + [("d", "x", 0.0)] + [(None, None, 1.0)]
    got = {r.host: r for r in quality.site_quality(spark.createDataFrame(rows, "host string, path string, p double")).collect()}
    overall = got["a"].overall_quality
    assert got["a"].path_quality < 0.1 and got["b"].path_quality > 0.9
    assert abs(got["d"].path_quality - overall) < abs(got["a"].path_quality - overall)
    assert None in got


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, None, None, "x"), (1, "", "h", None, "x"), (2, "Some plain words here.", "h", "p", "x")],
                               "doc_id long, text string, source string, lang string, Quality string")
    model = quality.TextModel(quality.fit_logistic(np.array([[0.0] * 5, [1.0] * 5]), np.array([1.0, 0.0])))
    got = quality.score(df, model, "source", "lang")
    assert got.count() == 3 and got.where("quality between 0 and 1").count() == 3
    assert quality.score(df.limit(0), model, "source", "lang").count() == 0


def test_other_columns_come_back_unchanged(spark, monkeypatch):
    names = ["text", "source", "lang", "overall_quality", "figures", "host", "p", "row"]
    df = spark.createDataFrame([("Some plain words here.", *names[1:])], names)
    model = quality.TextModel(quality.fit_logistic(np.array([[0.0] * 5, [1.0] * 5]), np.array([1.0, 0.0])))
    for sites in (0, 10):
        monkeypatch.setattr(quality, "BROADCAST_SITES", sites)
        got = quality.score(df, model, "source", "lang")
        assert got.columns == [*names, "text_quality", "host_quality", "path_quality", "quality"]
        assert got.first()[1:8] == tuple(names[1:])


def test_a_document_alone_on_its_site_counts_once(spark):
    """Alone on its host, a document has the overall share as its site's figure."""
    model = quality.TextModel(quality.fit_logistic(np.array([[0.0] * 5, [1.0] * 5]), np.array([1.0, 0.0])))
    rows = [("Some plain words here.", "a", "x")] * 5 + [("%$#&* " * 50_000, "b", "x")]
    got = quality.score(spark.createDataFrame(rows, "text string, source string, lang string"), model, "source", "lang")
    alone = got.where("source = 'b'").first()
    sites = quality.site_quality(got.selectExpr("source as host", "lang as path", "text_quality as p")).first()
    assert abs(alone.path_quality - sites.overall_quality) < 1e-9 and abs(alone.host_quality - sites.overall_quality) < 1e-9
