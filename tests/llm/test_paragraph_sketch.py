"""Paragraph sketches against the digests' plain set difference."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from followtrack.llm import paragraph_sketch as ps


def test_likeness_equals_the_set_difference(spark):
    random.seed(4)
    pool = [f"Sentence number {i}." for i in range(3000)]
    rows = [("", ""), (None, "a"), (None, None), ("same. Text\nhere", "same. Text\nhere")]
    for n, changed in ((5, 1), (40, 3), (40, 40), (600, 600), (600, 10), (1500, 700)):
        for _ in range(4):
            a = random.sample(pool[:1500], n)
            b = a[:-changed] + random.sample(pool[1500:], random.randrange(changed + 1))
            rows.append(("\n".join(a), " ".join(b)))
    df = spark.createDataFrame(rows, "a string, b string").select(*[ps.digests(F.col(c)).alias(c) for c in "ab"])
    got = df.select("a", "b", ps.likeness(F.col("a"), F.col("b"), ps.sketch(F.col("a")), ps.sketch(F.col("b"))).alias("near")).collect()
    for r in got:
        total = len(r.a) + len(r.b)
        want = 1 - len(set(r.a) ^ set(r.b)) / total if total else 1.0
        assert abs(r.near - want) < 1e-9, (len(r.a), len(r.b))


def test_documents(spark, data_dir):
    root = str(data_dir / "sf0.01")
    texts = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{root}/documents.parquet").collect())
    rows = {r.doc_id: r for r in ps.document_fingerprints(spark, root).collect()}
    assert len(rows) == len(texts)
    prints: dict[str, str] = {}
    for (i, text), (_, following) in zip(texts, texts[1:] + texts[:1], strict=True):
        moved = len(text) // 4
        edited = text[: len(text) - moved] + following[:moved]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, rows[i].fingerprint) == rows[i].fingerprint
    closer = [r.near_edited > r.near_next for r in rows.values()]
    assert sum(closer) > 0.9 * len(closer)


def test_long_sentences_and_runs_of_blanks(spark):
    # Made-up texts without full stops, of which the second is the first with another last quarter.
    draw = random.Random(1)
    words = [f"w{draw.randrange(5000)}" for _ in range(2000)]
    other = [f"x{draw.randrange(5000)}" for _ in range(500)]
    rows = [(" ".join(words), " ".join(words[:1500] + other)), ("a" + " " * 1_000_000 + "b\n" * 2, "a\t\n" + "\n" * 1_000_000)]
    df = spark.createDataFrame(rows, "a string, b string").select(*[ps.digests(F.col(c)).alias(c) for c in "ab"])
    got = df.select(ps.likeness(F.col("a"), F.col("b"), ps.sketch(F.col("a")), ps.sketch(F.col("b"))).alias("near")).collect()
    assert 0.6 < got[0].near < 0.9


def test_odd_rows(spark):
    df = spark.createDataFrame([(3, "ccccc"), (1, None), (3, "ccccc"), (None, "x"), (9, "iiii")], "doc_id long, text string")
    got = ps.with_next(df, F.length("text").alias("length")).collect()
    assert {r.doc_id: (r.next.length, r.next.moved) for r in got} == {1: (5, ""), 3: (4, "i"), 9: (0, "")}
    assert ps.with_next(df.limit(0)).count() == 0
    assert ps.with_next(df.where("doc_id = 9")).first().next.moved == "i"
