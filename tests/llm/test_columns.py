"""Columns computed on Arrow batches of texts."""

from __future__ import annotations

import pyarrow as pa

from followtrack.llm.columns import with_batch_columns


def test_a_kept_input_is_sent_once_and_keeps_its_place(spark):
    rows = [(1, "one", True), (2, None, False), (3, "three", None)]
    df = spark.createDataFrame(rows, "id long, text string, seen boolean")

    def size(texts: pa.Array) -> dict[str, pa.Array]:
        return {"size": pa.array([len(t) for t in texts.to_pylist()])}

    got = with_batch_columns(df, "text", size, "size long")
    assert got.columns == ["id", "text", "seen", "size"]
    assert sorted(map(tuple, got.collect())) == [(1, "one", True, 3), (2, None, False, 0), (3, "three", None, 5)]
    sent = got._jdf.queryExecution().analyzed().children().head().output()
    assert sent.size() == 3
