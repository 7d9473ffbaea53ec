"""Toxicity scores: gradients by differences, held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np

from followtrack.llm import toxicity


def test_gradients_equal_differences(monkeypatch):
    network = toxicity.Network()
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    rng = np.random.default_rng(1)
    x, y = rng.standard_normal((4, 6, toxicity.INPUTS)), np.array([0, 1, 1, 0])
    logits, trace = network.forward(x)
    got = network.gradients(toxicity._sigmoid(logits) - y, trace)
    loss = lambda: (np.logaddexp(0, network.forward(x)[0]) - y * network.forward(x)[0]).sum()
    for name, values in network.p.items():
        for at in list(np.ndindex(values.shape))[:: max(1, values.size // 5)]:
            kept = values[at]
            values[at] = kept + 1e-3
            up = loss()
            values[at] = kept - 1e-3
            down = loss()
            values[at] = kept
            assert abs((up - down) / 2e-3 - got[name][at]) < 1e-3, (name, at)


def test_windows_cover_every_word():
    for n in (0, 1, 31, 32, 33, 56, 57, 500):
        found = toxicity.windows(np.arange(1, n + 1))
        assert set(found.ravel()) - {0} == set(range(1, n + 1))
        assert found.shape[1] == toxicity.WINDOW


def test_held_out_documents(spark, data_dir):
    root = str(data_dir / "sf0.1")
    scores = toxicity.document_scores(spark, root)
    rows = scores.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert len(rows) > 500 and rows.score.between(0, 1).all()
    assert (rows.predicted == rows.toxic).mean() > 0.97
    assert rows.predicted[rows.toxic == 1].mean() > 0.85


def test_one_insult_in_a_very_long_text(spark):
    # Made-up prose; "grobnik" stands for an insult that only toxic examples use.
    random.seed(2)
    prose = lambda n: " ".join("".join(random.choices("aeilnrst", k=random.randrange(2, 8))) for _ in range(n))
    texts = [prose(80) + (" you grobnik " if i % 4 == 0 else " you friend ") + prose(80) for i in range(200)]
    model = toxicity.train(texts, [int(i % 4 == 0) for i in range(200)])
    rows = spark.createDataFrame([
        (1, prose(40_000) + " grobniks " + prose(9), "x"), (2, prose(100), "x"), (3, None, None), (4, "", "x")],
        "doc_id long, text string, score string")
    got = {r.doc_id: r.score for r in toxicity.score(rows, model).collect()}
    assert got[1] > 0.5 > max(got[2], got[3]) and got[3] == got[4]
    assert toxicity.score(rows.limit(0), model).count() == 0


def test_one_kind_of_label_only():
    assert toxicity.Reader(toxicity.train(["a b"], [0])).scores(["a", ""]).max() < 0.5
    assert toxicity.Reader(toxicity.train([], [])).scores(["a"]).max() < 0.5
