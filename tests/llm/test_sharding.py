"""Shuffle into shards: exact sizes, gapless slots, uniform targets."""

from __future__ import annotations

import numpy as np

from followtrack.llm import sharding


def test_every_row_gets_its_own_place(spark):
    df = spark.range(1003).selectExpr("nullif(id % 500, 7) as doc_id", "'x' as Slot").repartition(7)
    for block_rows in (10, 10_000):
        rows = sharding.shuffle_into_shards(df, 10, block_rows=block_rows).collect()
        places: dict[int, list[int]] = {}
        for r in rows:
            places.setdefault(r.shard, []).append(r.slot)
        assert sorted(map(len, places.values())) == [100] * 7 + [101] * 3
        assert all(sorted(p) == list(range(len(p))) for p in places.values())
        assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in df.collect())
    assert sharding.shuffle_into_shards(df.limit(0), 10).count() == 0
    assert sharding.shuffle_into_shards(df.limit(3), 10).count() == 3


def test_matrix_has_exact_margins_and_hypergeometric_cells():
    sizes, needed = np.array([30, 0, 50, 20]), np.array([25, 40, 35])
    cells = []
    for seed in range(2000):
        lines = np.array([sharding.matrix_line(sizes, needed, p, seed) for p in range(4)])
        assert (lines.sum(axis=1) == sizes).all() and (lines.sum(axis=0) == needed).all()
        cells.append(lines[0, 0])
    # 30 of 100 rows drawn, 25 of them bound for the first block.
    assert abs(np.mean(cells) - 7.5) < 0.15
    assert abs(np.var(cells) - 30 * 0.25 * 0.75 * 70 / 99) < 0.5


def test_large_draws_follow_the_same_law():
    rng = np.random.default_rng(1)
    draws = np.array([sharding.hypergeometric(rng, 3 * 10**9, 10**9, 10**6) for _ in range(400)])
    assert abs(draws.mean() - 750_000) < 5 * 433 / 20 and 0.8 < draws.std() / 433 < 1.2


def test_documents(spark, data_dir):
    rows = sharding.document_shards(spark, str(data_dir / "sf0.01")).toPandas()
    assert set(rows.groupby("shard").size()) == {25} and rows.doc_id.is_unique and len(rows) == 1000
